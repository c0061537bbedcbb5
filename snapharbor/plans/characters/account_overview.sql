-- Each account's characters, achievements and rank by score.
WITH current_characters AS (
    SELECT * FROM target_characters WHERE ocid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ocid ORDER BY date_info DESC, loaded_at DESC, account_id DESC, character_level DESC) = 1
), current_achievements AS (
    SELECT * FROM target_achievements WHERE achievement_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, achievement_id ORDER BY date_info DESC, loaded_at DESC, score DESC) = 1
)
SELECT account_id, count(ocid) AS characters,
    first(ocid ORDER BY character_level DESC NULLS LAST, ocid NULLS LAST) AS main_ocid,
    max(character_level) AS main_level, count(achievement_id) AS achievements, coalesce(sum(score), 0) AS total_score,
    rank() OVER (ORDER BY round(coalesce(sum(score), 0), 6) DESC) AS score_rank
FROM (FROM current_characters UNION ALL BY NAME FROM current_achievements)
WHERE account_id IS NOT NULL
GROUP BY account_id
