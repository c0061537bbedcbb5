-- Each run's requests that are done, failing and untried.
-- uses: queued_calls, parsed_replies
WITH asked AS (
    SELECT DISTINCT run_id, ocid, request_date, data_nm, skill_grade FROM queued_calls WHERE run_id IS NOT NULL
), tried AS (
    SELECT q.*, count(call_id) AS replies, min(called_at) FILTER (is_good) AS done_at
    FROM asked q LEFT JOIN parsed_replies r ON r.ocid IS NOT DISTINCT FROM q.ocid AND r.request_date = q.request_date
        AND r.data_nm = q.data_nm AND r.skill_grade IS NOT DISTINCT FROM q.skill_grade
    GROUP BY ALL
)
SELECT run_id, messages, count(*) AS requests, count(done_at) AS done,
    count(*) FILTER (replies > 0 AND done_at IS NULL) AS failing, count(*) FILTER (replies = 0) AS untried,
    done / requests AS progress, CASE WHEN done = requests THEN max(done_at) END AS completed_at
FROM tried JOIN (SELECT run_id, count(*) AS messages FROM valid_messages GROUP BY run_id) USING (run_id)
GROUP BY run_id, messages
