-- The rows of all pending achievement loads.
-- uses: tried_loads, snapshot_elements
SELECT uuid AS load_id, date_info, account_id,
    CASE WHEN json_type(element, '$.achievement_id') LIKE '%BIGINT'
        THEN TRY_CAST(element ->> '$.achievement_id' AS BIGINT) END AS achievement_id,
    CASE WHEN json_type(element, '$.achievement_name') = 'VARCHAR'
        THEN element ->> '$.achievement_name' END AS achievement_name,
    CASE WHEN json_type(element, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (element ->> '$.score')::DOUBLE END AS score
FROM tried_loads JOIN snapshot_elements USING (source_path, dataset)
WHERE dataset = 'user_achievement'
