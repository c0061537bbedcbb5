-- One retry message per character, day and endpoint that has a request worth repeating.
-- uses: parsed_replies
WITH unsettled AS (
    SELECT ocid, request_date, data_nm, skill_grade, count(*) AS replies, max(called_at) AS last_called_at,
        first(http_status ORDER BY called_at DESC, call_id DESC) AS last_status
    FROM parsed_replies WHERE ocid IS NOT NULL GROUP BY ALL HAVING NOT bool_or(is_good)
)
SELECT ocid, request_date, data_nm, count(*) AS due_requests, sum(replies)::BIGINT AS failed_calls,
    max(last_called_at) AS last_failed_at
FROM unsettled
WHERE last_status IS NULL OR last_status IN (200, 429) OR last_status >= 500
GROUP BY ALL
