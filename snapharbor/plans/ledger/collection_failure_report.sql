-- Attempts and failures per endpoint and day, per endpoint, and in total.
WITH levels AS (
    SELECT 'day' AS level, data_name, date_info, status, msg, source_path FROM load_ledger
    UNION ALL SELECT 'endpoint', data_name, 'all', status, msg, source_path FROM load_ledger
    UNION ALL SELECT 'total', 'all', 'all', status, msg, source_path FROM load_ledger
)
SELECT level, data_name, date_info, count(*) AS attempts,
    count(*) FILTER (status = 'FAIL') AS failures,
    count(*) FILTER (status = 'FAIL' AND starts_with(msg, 'API request failed: 429,')) AS throttled,
    count(DISTINCT split_part(source_path, '/', 1)) FILTER (status = 'FAIL') AS failing_buckets,
    failures / attempts AS failure_rate
FROM levels GROUP BY level, data_name, date_info
