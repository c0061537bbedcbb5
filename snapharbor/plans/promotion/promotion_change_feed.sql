-- What promoting the STAGING loads would do to each of their characters.
-- uses: waiting_characters
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ocid ORDER BY date_info DESC, loaded_at DESC, load_id DESC,
        account_id DESC, character_name DESC, world_name DESC, character_class DESC, character_level DESC,
        is_new DESC) AS place
    FROM (SELECT *, false AS is_new FROM target_characters UNION ALL SELECT *, true FROM waiting_characters)
), best AS (
    SELECT * FROM ranked QUALIFY place = min(place) OVER (PARTITION BY ocid, is_new)
)
SELECT n.ocid,
    CASE
        WHEN o.ocid IS NULL THEN 'insert'
        WHEN o.place < n.place THEN 'stale'
        WHEN o.account_id IS NOT DISTINCT FROM n.account_id
            AND o.character_name IS NOT DISTINCT FROM n.character_name
            AND o.world_name IS NOT DISTINCT FROM n.world_name
            AND o.character_class IS NOT DISTINCT FROM n.character_class
            AND o.character_level IS NOT DISTINCT FROM n.character_level THEN 'unchanged'
        ELSE 'update'
    END AS change,
    o.character_name AS old_name, n.character_name AS new_name,
    o.character_level AS old_level, n.character_level AS new_level,
    o.date_info AS old_date_info, n.date_info AS new_date_info
FROM best n LEFT JOIN best o ON o.ocid = n.ocid AND NOT o.is_new
WHERE n.is_new
