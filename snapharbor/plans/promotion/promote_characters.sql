-- The character target after the STAGING loads are merged into it.
-- uses: waiting_characters
SELECT ocid, account_id, character_name, world_name, character_class, character_level, date_info, load_id, loaded_at
FROM (FROM target_characters UNION ALL BY NAME FROM waiting_characters)
WHERE ocid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ocid ORDER BY date_info DESC, loaded_at DESC, load_id DESC, account_id DESC,
    character_name DESC, world_name DESC, character_class DESC, character_level DESC) = 1
