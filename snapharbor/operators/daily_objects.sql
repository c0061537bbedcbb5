-- Each character's latest JSON object per endpoint and requested day, whatever the skill grade.
-- uses: parsed_replies
SELECT ocid, request_date, data_nm, call_id, doc
FROM parsed_replies
WHERE ocid IS NOT NULL AND json_type(doc) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY ocid, request_date, data_nm ORDER BY called_at DESC, call_id DESC) = 1
