-- The typed fields of each character's basic document per day.
-- uses: daily_objects
SELECT ocid, request_date,
    CASE WHEN json_type(doc, '$.character_name') = 'VARCHAR' THEN doc ->> '$.character_name' END AS character_name,
    CASE WHEN json_type(doc, '$.world_name') = 'VARCHAR' THEN doc ->> '$.world_name' END AS world_name,
    CASE WHEN json_type(doc, '$.character_class') = 'VARCHAR' THEN doc ->> '$.character_class' END AS character_class,
    CASE WHEN json_type(doc, '$.guild_name') = 'VARCHAR' THEN doc ->> '$.guild_name' END AS guild_name,
    CASE WHEN json_type(doc, '$.character_level') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> '$.character_level' AS BIGINT) END AS character_level,
    CASE WHEN json_type(doc, '$.character_exp') LIKE '%BIGINT'
        THEN TRY_CAST(doc ->> '$.character_exp' AS BIGINT) END AS character_exp
FROM daily_objects WHERE data_nm = 'character/basic'
