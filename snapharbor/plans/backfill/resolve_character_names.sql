-- Each requested name's smallest id and its number of bearers.
-- uses: typed_names
SELECT run_id, name_no, character_name, min(ocid) AS ocid, count(DISTINCT ocid) AS candidates
FROM typed_names LEFT JOIN target_characters USING (character_name)
GROUP BY run_id, name_no, character_name
