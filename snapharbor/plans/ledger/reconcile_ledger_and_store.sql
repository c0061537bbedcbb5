-- Every path of the ledger or the store, with what is wrong with it.
WITH paths AS (
    SELECT source_path, count(uuid) AS loads, count(*) FILTER (status = 'READY') AS ready_loads,
        max(strlen(body)) AS object_bytes, count(*) FILTER (status = 'FAIL') AS failures
    FROM load_ledger FULL JOIN landed_objects USING (source_path)
    GROUP BY source_path
)
SELECT * EXCLUDE (failures),
    CASE
        WHEN loads = 0 THEN 'orphan_object'
        WHEN object_bytes IS NOT NULL AND failures = loads THEN 'failed_but_landed'
        WHEN object_bytes IS NULL AND failures = loads THEN 'never_landed'
        WHEN object_bytes IS NULL AND ready_loads > 0 THEN 'missing_object'
        WHEN object_bytes IS NULL THEN 'purged'
        WHEN ready_loads > 1 THEN 'ready_twice'
        ELSE 'ok'
    END AS finding
FROM paths
