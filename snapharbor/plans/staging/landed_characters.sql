-- The characters of every landed object, with absent and mistyped fields as null.
-- uses: snapshot_elements
SELECT source_path,
    CASE WHEN json_type(e, '$.ocid') = 'VARCHAR' THEN e ->> '$.ocid' END AS ocid,
    account_id,
    CASE WHEN json_type(e, '$.character_name') = 'VARCHAR' THEN e ->> '$.character_name' END AS character_name,
    CASE WHEN json_type(e, '$.world_name') = 'VARCHAR' THEN e ->> '$.world_name' END AS world_name,
    CASE WHEN json_type(e, '$.character_class') = 'VARCHAR' THEN e ->> '$.character_class' END AS character_class,
    CASE WHEN json_type(e, '$.character_level') LIKE '%BIGINT' THEN TRY_CAST(e ->> '$.character_level' AS BIGINT) END
        AS character_level
FROM (SELECT *, element AS e FROM snapshot_elements WHERE dataset = 'character_list')
