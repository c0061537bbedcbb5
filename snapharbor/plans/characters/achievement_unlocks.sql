-- The days between which each account gained each achievement.
-- uses: held_achievements
SELECT *,
    (SELECT max(day) FROM held_achievements h WHERE h.account_id = spans.account_id AND day < first_seen) AS absent_on,
    row_number() OVER (PARTITION BY account_id ORDER BY first_seen, achievement_id) AS unlock_no
FROM (
    SELECT account_id, achievement_id, min(day) AS first_seen, max(day) AS last_seen
    FROM held_achievements GROUP BY ALL) AS spans
