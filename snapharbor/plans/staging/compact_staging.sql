-- The staged achievements of loads that are not DONE, with equal rows merged.
SELECT load_id, date_info, account_id, achievement_id, achievement_name, score,
    min(loaded_at) AS loaded_at, count(*) AS copies
FROM staged_achievements
WHERE load_id NOT IN (SELECT uuid FROM load_ledger WHERE status = 'DONE')
GROUP BY ALL
