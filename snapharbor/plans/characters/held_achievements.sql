-- Which account holds which achievement on which day.
SELECT DISTINCT account_id, achievement_id, strptime(date_info, '%Y%m%d')::DATE AS day
FROM staged_achievements WHERE account_id IS NOT NULL AND achievement_id IS NOT NULL
