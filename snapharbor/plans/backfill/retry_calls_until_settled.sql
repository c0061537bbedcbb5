-- Each queued request's outcome when its recorded replies answer its attempts in turn.
-- uses: queued_calls, parsed_replies
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY ocid, request_date, data_nm, skill_grade ORDER BY called_at, call_id) AS attempt
    FROM parsed_replies
), checked AS (
    SELECT *,
        CASE
            WHEN is_good THEN 'succeeded'
            WHEN http_status NOT IN (200, 429) AND http_status < 500 THEN 'refused'
            WHEN attempt = 5 THEN 'gave_up'
        END AS ending
    FROM numbered WHERE attempt <= 5
), last_used AS (
    SELECT * FROM checked
    QUALIFY row_number() OVER (PARTITION BY ocid, request_date, data_nm, skill_grade
        ORDER BY CASE WHEN ending IS NOT NULL THEN attempt END NULLS LAST, attempt DESC) = 1
)
SELECT q.*, coalesce(ending, 'unanswered') AS outcome, coalesce(attempt, 0)::INTEGER AS attempts, call_id, http_status
FROM (SELECT DISTINCT ocid, request_date, data_nm, skill_grade FROM queued_calls WHERE ocid IS NOT NULL) q
LEFT JOIN last_used r ON r.ocid = q.ocid AND r.request_date = q.request_date
    AND r.data_nm = q.data_nm AND r.skill_grade IS NOT DISTINCT FROM q.skill_grade
