-- Each requested name's bearer on the day of its run, and its latest bearer.
-- uses: typed_names
WITH sightings AS (
    SELECT DISTINCT character_name, ocid AS bearer, strptime(date_info, '%Y%m%d')::DATE AS day
    FROM staged_characters WHERE ocid IS NOT NULL
)
SELECT run_id, name_no, character_name,
    first(bearer ORDER BY day DESC, bearer) FILTER (day <= today) AS ocid,
    max(day) FILTER (day <= today) AS seen_on,
    first(bearer ORDER BY day DESC, bearer) AS latest_ocid
FROM typed_names LEFT JOIN sightings USING (character_name)
GROUP BY run_id, name_no, character_name
