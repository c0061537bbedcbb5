-- Each request's latest reply, good or not.
-- uses: parsed_replies
SELECT * FROM parsed_replies
QUALIFY row_number() OVER (
    PARTITION BY ocid, request_date, data_nm, skill_grade ORDER BY called_at DESC, call_id DESC) = 1
