-- Each landed object's outcome, judged by its path and body alone.
-- uses: snapshot_elements
WITH objects AS (
    SELECT source_path, string_split(source_path, '/') AS parts,
        CASE WHEN len(parts) > 2 THEN array_to_string(parts[2:-2], '_') END AS dataset,
        CASE
            WHEN dataset IS NULL OR dataset NOT IN ('character_list', 'user_achievement') THEN 'unknown_dataset'
            WHEN records IS NULL THEN 'bad_json'
            ELSE 'staged'
        END AS outcome
    FROM parsed_objects
)
SELECT source_path, dataset, outcome,
    CASE WHEN outcome = 'staged' THEN count(list_name) END AS rows_staged,
    CASE WHEN outcome = 'staged' THEN count(DISTINCT account_id) END AS accounts
FROM objects LEFT JOIN snapshot_elements USING (source_path, dataset)
GROUP BY source_path, dataset, outcome
