-- Each staged load's repeated, keyless and conflicting rows.
WITH staged AS (
    SELECT 'character_list' AS dataset, load_id, loaded_at, ocid AS row_key,
        json_array(account_id, ocid, character_name, world_name, character_class, character_level, date_info) AS content
    FROM staged_characters
    UNION ALL
    SELECT 'user_achievement', load_id, loaded_at, achievement_id || ':' || account_id,
        json_array(account_id, achievement_id, achievement_name, score, date_info)
    FROM staged_achievements
), compared AS (
    SELECT *, count(DISTINCT content::VARCHAR) OVER (PARTITION BY dataset, load_id, row_key) > 1 AS conflicts
    FROM staged
)
SELECT dataset, load_id, status AS ledger_status,
    count(*) AS staged_rows,
    count(DISTINCT content::VARCHAR) AS distinct_rows,
    count(*) FILTER (row_key IS NULL) AS null_key_rows,
    count(DISTINCT row_key) FILTER (conflicts) AS conflicting_keys,
    count(DISTINCT loaded_at) AS appends
FROM compared LEFT JOIN load_ledger ON uuid = load_id
GROUP BY dataset, load_id, status
