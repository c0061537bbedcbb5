-- The share of each day's accounts that holds each achievement.
-- uses: held_achievements
SELECT achievement_id, day AS snapshot_date, count(*) AS holders, accounts, count(*) / accounts AS share,
    rank() OVER (PARTITION BY day ORDER BY count(*)) AS rarity_rank
FROM (SELECT *, count(DISTINCT account_id) OVER (PARTITION BY day) AS accounts FROM held_achievements)
GROUP BY achievement_id, day, accounts
