-- The character target after all stored character lists are merged into it.
-- uses: snapshot_attempts
WITH elements AS (
    SELECT *, unnest(json_extract(record, '$.character_list[*]')) AS e
    FROM (
        SELECT date_info, fetched_at, unnest(records) AS record
        FROM snapshot_attempts WHERE is_stored AND data_name = 'character/list')
), candidates AS (
    SELECT ocid, account_id, character_name, world_name, character_class, character_level, date_info, loaded_at
    FROM target_characters
    UNION ALL
    SELECT
        CASE WHEN json_type(e, '$.ocid') = 'VARCHAR' THEN e ->> '$.ocid' END,
        CASE WHEN json_type(record, '$.account_id') = 'VARCHAR' THEN record ->> '$.account_id' END,
        CASE WHEN json_type(e, '$.character_name') = 'VARCHAR' THEN e ->> '$.character_name' END,
        CASE WHEN json_type(e, '$.world_name') = 'VARCHAR' THEN e ->> '$.world_name' END,
        CASE WHEN json_type(e, '$.character_class') = 'VARCHAR' THEN e ->> '$.character_class' END,
        CASE WHEN json_type(e, '$.character_level') LIKE '%BIGINT'
            THEN TRY_CAST(e ->> '$.character_level' AS BIGINT) END,
        date_info, fetched_at
    FROM elements
)
SELECT * FROM candidates
WHERE ocid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ocid ORDER BY date_info DESC, loaded_at DESC, account_id DESC,
    character_name DESC, world_name DESC, character_class DESC, character_level DESC) = 1
