-- Every load's status after all READY loads have been tried.
-- uses: tried_loads, parsed_objects, snapshot_elements
WITH outcomes AS (
    SELECT uuid, dataset,
        CASE
            WHEN dataset NOT IN ('character_list', 'user_achievement') THEN 'unknown_dataset'
            WHEN o.source_path IS NULL THEN 'missing_object'
            WHEN o.records IS NULL THEN 'bad_json'
        END AS reason,
        (SELECT count(*) FROM snapshot_elements e WHERE e.source_path = t.source_path AND e.dataset = t.dataset)
            AS elements,
        CASE WHEN reason IS NULL THEN 'STAGING' ELSE 'FAIL' END AS outcome
    FROM tried_loads t LEFT JOIN parsed_objects o ON o.source_path = t.source_path
)
SELECT uuid,
    coalesce(outcome, CASE status WHEN 'READY' THEN 'SUPERSEDED' ELSE status END) AS status,
    reason,
    CASE WHEN outcome = 'STAGING' THEN 'stg.stg_' || dataset END AS staging_table,
    CASE WHEN outcome = 'STAGING' THEN elements END AS rows_staged
FROM load_ledger LEFT JOIN outcomes USING (uuid)
