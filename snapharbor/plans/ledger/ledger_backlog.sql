-- Loads per endpoint and status, with rows for READY and STAGING even when there are none.
WITH shown AS (
    SELECT DISTINCT data_name, unnest([status, 'READY', 'STAGING']) AS status FROM load_ledger
)
SELECT data_name, status, count(uuid) AS loads, count(DISTINCT source_path) AS paths, min(update_date) AS oldest_update,
    count(*) FILTER (status IN ('READY', 'STAGING', 'PROCESSING')
        AND update_date < (SELECT max(update_date) FROM load_ledger) - INTERVAL 24 HOUR) AS overdue
FROM shown LEFT JOIN load_ledger USING (data_name, status)
GROUP BY data_name, status
