-- Every load after its last requested change.
WITH last_changes AS (
    SELECT *, count(*) OVER (PARTITION BY uuid) AS changes
    FROM (SELECT DISTINCT * FROM status_changes)
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT uuid, l.status AS previous_status, coalesce(c.status, l.status) AS status,
    coalesce(changed_at, update_date) AS update_date, coalesce(changes, 0) AS changes
FROM load_ledger l LEFT JOIN last_changes c USING (uuid)
