-- The achievement target after the STAGING loads are merged into it.
SELECT account_id, achievement_id, achievement_name, score, date_info, load_id, loaded_at
FROM (
    FROM target_achievements
    UNION ALL BY NAME
    FROM staged_achievements WHERE load_id IN (SELECT uuid FROM load_ledger WHERE status = 'STAGING'))
WHERE account_id IS NOT NULL AND achievement_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, achievement_id
    ORDER BY date_info DESC, loaded_at DESC, load_id DESC, achievement_name DESC, score DESC) = 1
