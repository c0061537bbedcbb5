-- The rows of the pending character load with the longest landed array.
-- uses: landed_characters
WITH chosen AS (
    SELECT uuid, date_info, source_path
    FROM load_ledger JOIN landed_objects USING (source_path)
    WHERE status = 'READY' AND data_name = 'character/list'
        AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
    ORDER BY length(body) DESC, uuid
    LIMIT 1
)
SELECT uuid AS load_id, date_info, 'stg.stg_character_list' AS staging_table,
    ocid, account_id, character_name, world_name, character_class, character_level
FROM chosen JOIN landed_characters USING (source_path)
