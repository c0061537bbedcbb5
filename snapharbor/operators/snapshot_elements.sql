-- One row per element of either list of every landed account record.
-- uses: parsed_objects
WITH accounts AS (
    SELECT *, CASE WHEN json_type(record, '$.account_id') = 'VARCHAR' THEN record ->> '$.account_id' END AS account_id
    FROM (SELECT source_path, modified_at, unnest(records) AS record FROM parsed_objects)
)
SELECT source_path, modified_at, account_id, 'character_list' AS dataset, 'character_list' AS list_name,
    unnest(json_extract(record, '$.character_list[*]')) AS element
FROM accounts
UNION ALL
SELECT source_path, modified_at, account_id, 'user_achievement', 'achievement_achieve',
    unnest(json_extract(record, '$.achievement_achieve[*]'))
FROM accounts
