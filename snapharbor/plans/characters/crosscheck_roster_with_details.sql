-- Each basic document beside the roster row of its character and day.
-- uses: basic_documents
WITH roster AS (
    SELECT *, strptime(date_info, '%Y%m%d')::DATE AS request_date FROM staged_characters
    QUALIFY row_number() OVER (
        PARTITION BY ocid, date_info ORDER BY loaded_at DESC, character_name DESC, character_level DESC) = 1
)
SELECT ocid, request_date, d.character_name AS detail_name, r.character_name AS roster_name,
    d.character_level AS detail_level, r.character_level AS roster_level,
    CASE
        WHEN load_id IS NULL THEN 'no_snapshot'
        WHEN detail_name IS NULL OR roster_name IS NULL OR detail_level IS NULL OR roster_level IS NULL
            THEN 'incomplete'
        WHEN detail_name <> roster_name THEN 'name_differs'
        WHEN detail_level <> roster_level THEN 'level_differs'
        ELSE 'same'
    END AS finding
FROM basic_documents d LEFT JOIN roster r USING (ocid, request_date)
