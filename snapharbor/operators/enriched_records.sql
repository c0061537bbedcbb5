-- One row per record of a good reply, with its id, date and number of fields after enrichment.
-- uses: parsed_replies
SELECT call_id, record_no, replace(data_nm, '/', '_') AS table_nm,
    CASE
        WHEN json_type(record) = 'OBJECT' AND ocid IS NOT NULL THEN ocid
        WHEN json_type(record, '$.ocid') = 'VARCHAR' THEN record ->> '$.ocid'
    END AS doc_ocid,
    CASE json_type(record, '$.date')
        WHEN 'NULL' THEN call_day::VARCHAR || 'T00:00+09:00'
        WHEN 'VARCHAR' THEN record ->> '$.date'
    END AS doc_date,
    CASE WHEN json_type(record) = 'OBJECT'
        THEN len(list_distinct(json_keys(record) || [CASE WHEN ocid IS NOT NULL THEN 'ocid' END]))
    END AS fields
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM parsed_replies)
