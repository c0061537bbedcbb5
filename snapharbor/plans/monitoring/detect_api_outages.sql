-- The runs of consecutive hours with at least ten calls, half or more of them faults.
WITH calls AS (
    SELECT epoch_us(called_at) // 3600000000 AS hour, coalesce(http_status >= 500, true) AS is_fault, ocid
    FROM detail_replies
), down AS (
    SELECT hour, hour - row_number() OVER (ORDER BY hour) AS run
    FROM calls GROUP BY hour HAVING count(*) >= 10 AND 2 * count(*) FILTER (is_fault) >= count(*)
)
SELECT to_timestamp(min(hour) * 3600) AS started_at, to_timestamp((max(hour) + 1) * 3600) AS ended_at,
    count(*) AS calls, count(*) FILTER (is_fault) AS faults, count(DISTINCT ocid) FILTER (is_fault) AS characters_hit
FROM calls JOIN down USING (hour)
GROUP BY run
