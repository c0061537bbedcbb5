-- The fields and JSON types of the list elements of all landed objects.
-- uses: snapshot_elements, json_type_names
WITH members AS (
    SELECT *, unnest(json_keys(element)) AS field, unnest(json_extract(element, '$.*')) AS value
    FROM snapshot_elements WHERE json_type(element) = 'OBJECT'
)
SELECT list_name, field, json_type,
    count(*) AS elements, count(DISTINCT source_path) AS objects, min(modified_at) AS first_seen,
    CASE list_name
        WHEN 'character_list'
            THEN field IN ('ocid', 'character_name', 'world_name', 'character_class', 'character_level')
        ELSE field IN ('achievement_id', 'achievement_name', 'score')
    END AS is_declared
FROM members JOIN json_type_names ON sql_type = json_type(value)
GROUP BY list_name, field, json_type
