-- Each endpoint's calls in every hour that starts on a quarter.
-- uses: parsed_replies
SELECT data_nm, to_timestamp((epoch_us(called_at) // 900000000 - quarters_back) * 900) AS period_start,
    count(*) AS calls, count(*) FILTER (NOT is_good) AS failed, count(*) FILTER (http_status = 429) AS throttled,
    avg(elapsed_ms) AS mean_elapsed_ms
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM parsed_replies)
GROUP BY data_nm, period_start
