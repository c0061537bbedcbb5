-- Every load after the PROCESSING ones are finished, with the target rows that it has won.
WITH claimed AS (
    SELECT uuid FROM load_ledger WHERE status = 'PROCESSING'
), character_winners AS (
    SELECT load_id
    FROM (FROM target_characters UNION ALL BY NAME FROM staged_characters WHERE load_id IN (FROM claimed))
    WHERE ocid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ocid ORDER BY date_info DESC, loaded_at DESC, load_id DESC) = 1
), achievement_winners AS (
    SELECT load_id
    FROM (FROM target_achievements UNION ALL BY NAME FROM staged_achievements WHERE load_id IN (FROM claimed))
    WHERE account_id IS NOT NULL AND achievement_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, achievement_id ORDER BY date_info DESC, loaded_at DESC, load_id DESC) = 1
)
SELECT uuid,
    CASE l.status WHEN 'PROCESSING' THEN 'DONE' ELSE l.status END AS status,
    l.status = 'PROCESSING' AS resumed,
    (SELECT count(*) FROM character_winners WHERE load_id = uuid) AS character_rows,
    (SELECT count(*) FROM achievement_winners WHERE load_id = uuid) AS achievement_rows
FROM load_ledger l
