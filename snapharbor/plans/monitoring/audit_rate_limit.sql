-- Each caller's calls per day, by the number of its calls in the second that each one ends.
WITH calls AS (
    SELECT caller, (timezone('UTC', called_at) + INTERVAL 9 HOUR)::DATE AS call_day, http_status,
        count(*) OVER (PARTITION BY caller ORDER BY epoch_us(called_at)
            RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS in_second
    FROM detail_replies
)
SELECT caller, call_day, count(*) AS calls, max(in_second) AS peak_load, count(*) FILTER (in_second > 5) AS over_pace,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status = 429 AND in_second > 5) AS throttled_over_pace
FROM calls GROUP BY caller, call_day
