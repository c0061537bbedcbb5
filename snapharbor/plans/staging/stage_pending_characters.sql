-- The rows of all pending character loads.
-- uses: tried_loads, landed_characters
SELECT uuid AS load_id, date_info, ocid, account_id, character_name, world_name, character_class, character_level
FROM tried_loads JOIN landed_characters USING (source_path)
WHERE dataset = 'character_list'
