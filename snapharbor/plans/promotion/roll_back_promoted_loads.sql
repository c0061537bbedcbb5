-- The character target after each bucket's latest promoted loads are withdrawn.
WITH withdrawn AS (
    SELECT uuid FROM load_ledger WHERE status = 'DONE' AND data_name = 'character/list'
    QUALIFY date_info = max(date_info) OVER (PARTITION BY split_part(source_path, '/', 1))
), characters AS (
    SELECT ocid, bool_or(load_id IN (FROM withdrawn)) AS is_affected
    FROM target_characters WHERE ocid IS NOT NULL GROUP BY ocid
), best AS (
    SELECT * FROM (
        FROM target_characters
        UNION ALL BY NAME
        FROM staged_characters
        WHERE load_id IN (SELECT uuid FROM load_ledger WHERE status = 'DONE')
            AND ocid IN (SELECT ocid FROM characters WHERE is_affected))
    WHERE load_id NOT IN (FROM withdrawn)
    QUALIFY row_number() OVER (PARTITION BY ocid ORDER BY date_info DESC, loaded_at DESC, load_id DESC, account_id DESC,
        character_name DESC, world_name DESC, character_class DESC, character_level DESC) = 1
)
SELECT ocid, CASE WHEN NOT is_affected THEN 'kept' WHEN load_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
    account_id, character_name, world_name, character_class, character_level, date_info, load_id, loaded_at
FROM characters LEFT JOIN best USING (ocid)
