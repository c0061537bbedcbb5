-- The distinct queued requests without a good reply.
-- uses: queued_calls, parsed_replies
WITH requests AS (
    SELECT ocid, request_date, data_nm, skill_grade, count(*) AS messages, min(published_at) AS first_asked_at
    FROM queued_calls WHERE ocid IS NOT NULL GROUP BY ALL
)
SELECT q.*, count(call_id) AS failed_calls
FROM requests q LEFT JOIN parsed_replies r ON r.ocid = q.ocid AND r.request_date = q.request_date
    AND r.data_nm = q.data_nm AND r.skill_grade IS NOT DISTINCT FROM q.skill_grade
GROUP BY ALL
HAVING count(*) FILTER (is_good) = 0
