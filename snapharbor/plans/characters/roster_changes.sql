-- The characters found in only one of two consecutive rosters of an account.
WITH rosters AS (
    SELECT DISTINCT account_id, ocid, strptime(date_info, '%Y%m%d')::DATE AS day
    FROM staged_characters WHERE account_id IS NOT NULL AND ocid IS NOT NULL
), steps AS (
    SELECT account_id, day AS snapshot_date, lag(day) OVER (PARTITION BY account_id ORDER BY day) AS previous_date
    FROM (SELECT DISTINCT account_id, day FROM rosters)
)
SELECT account_id, snapshot_date, ocid,
    CASE WHEN max(day) = snapshot_date THEN 'added' ELSE 'removed' END AS change, previous_date
FROM steps JOIN rosters USING (account_id)
WHERE previous_date IS NOT NULL AND day IN (snapshot_date, previous_date)
GROUP BY account_id, snapshot_date, ocid, previous_date
HAVING count(*) = 1
