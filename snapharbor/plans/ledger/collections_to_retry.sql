-- The last failure of each path that has nothing but failures.
SELECT source_path, uuid, data_name, date_info, count(*) OVER (PARTITION BY source_path) AS attempts,
    update_date AS last_failed_at,
    CASE WHEN regexp_matches(msg, '^API request failed: [0-9]{3},') THEN substr(msg, 21, 3)::INTEGER END AS http_status,
    http_status IS NULL OR http_status = 429 OR http_status >= 500 AS retryable
FROM load_ledger
WHERE source_path NOT IN (SELECT source_path FROM load_ledger WHERE status <> 'FAIL')
QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY update_date DESC, uuid DESC) = 1
