-- Every queue message with its fields and, if it is invalid, the reason.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM request_queue
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM texts
)
SELECT partition_id, msg_offset, published_at, msg_value,
    CASE WHEN json_type(doc, '$.run_id') = 'VARCHAR' THEN doc ->> '$.run_id' END AS run_id,
    doc ->> '$.character_name' AS ocid,
    TRY_CAST(doc ->> '$.date' AS DATE) AS request_date,
    doc ->> '$.data_nm' AS data_nm,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'not_utf8'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN NOT list_has_all(json_keys(doc), ['data_nm', 'character_name', 'date']) THEN 'missing_field'
        WHEN json_type(doc, '$.data_nm') <> 'VARCHAR'
            OR json_type(doc, '$.character_name') NOT IN ('VARCHAR', 'NULL')
            OR request_date IS NULL
            OR NOT regexp_full_match(doc ->> '$.date', '\d{4}-\d{2}-\d{2}')
            OR request_date < DATE '0001-01-01' THEN 'bad_value'
    END AS reason
FROM parsed
