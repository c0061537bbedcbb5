-- Each load's number of staged characters before and after a restart.
-- uses: stage_pending_characters
WITH counts AS (
    SELECT load_id, coalesce(old.n, 0) AS rows_before, coalesce(new.n, 0) AS restaged,
        load_id IN (SELECT uuid FROM load_ledger WHERE status = 'READY') AS was_ready
    FROM (SELECT load_id, count(*) AS n FROM staged_characters GROUP BY load_id) AS old
    FULL JOIN (SELECT load_id, count(*) AS n FROM stage_pending_characters GROUP BY load_id) AS new USING (load_id)
)
SELECT load_id, rows_before,
    CASE WHEN was_ready THEN restaged ELSE rows_before END AS rows_after,
    CASE WHEN NOT was_ready THEN 'kept' WHEN rows_before = 0 THEN 'added' WHEN restaged = 0 THEN 'removed'
        ELSE 'replaced' END AS action
FROM counts
