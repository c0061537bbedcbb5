-- Each request's latest good reply.
-- uses: parsed_replies
SELECT ocid, request_date, data_nm, skill_grade, call_id, called_at,
    min(called_at) OVER request AS first_called_at, body
FROM parsed_replies
WHERE ocid IS NOT NULL AND is_good
WINDOW request AS (PARTITION BY ocid, request_date, data_nm, skill_grade)
QUALIFY row_number() OVER (request ORDER BY called_at DESC, call_id DESC) = 1
