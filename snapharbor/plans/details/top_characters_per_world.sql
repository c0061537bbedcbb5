-- The ten highest characters of each world and day.
-- uses: basic_documents
SELECT request_date, world_name,
    (row_number() OVER (PARTITION BY request_date, world_name
        ORDER BY character_level DESC, character_exp DESC NULLS LAST, ocid))::INTEGER AS place,
    ocid, character_name, character_level, character_exp
FROM basic_documents
WHERE world_name IS NOT NULL AND character_level IS NOT NULL
QUALIFY place <= 10
