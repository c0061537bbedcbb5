-- Every character of the target or of a DONE load, and whether the target holds what promotion should have left.
WITH held AS (
    SELECT ocid, count(*) AS target_rows, max(date_info) AS target_day
    FROM target_characters WHERE ocid IS NOT NULL GROUP BY ocid
), promoted AS (
    SELECT ocid, max(date_info) AS promoted_day
    FROM staged_characters
    WHERE ocid IS NOT NULL AND load_id IN (SELECT uuid FROM load_ledger WHERE status = 'DONE')
    GROUP BY ocid
)
SELECT ocid, coalesce(held.target_rows, 0) AS target_rows, target_day, promoted_day,
    CASE
        WHEN target_day IS NULL THEN 'missing'
        WHEN target_day < promoted_day THEN 'behind'
        WHEN held.target_rows > 1 THEN 'repeated'
        ELSE 'ok'
    END AS finding
FROM held FULL JOIN promoted USING (ocid)
