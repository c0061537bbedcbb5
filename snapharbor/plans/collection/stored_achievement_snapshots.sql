-- What the store holds after achievements are collected. The document is equal in value, not in spelling.
-- uses: snapshot_attempts
SELECT source_path,
    count(doc) AS ready_rows,
    count(*) - count(doc) AS fail_rows,
    any_value(reply_id) FILTER (is_stored) AS reply_id,
    any_value(CASE json_type(landed) WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'other' END)
        FILTER (is_stored) AS shape,
    any_value(len(records)) FILTER (is_stored) AS records,
    any_value(landed::VARCHAR) FILTER (is_stored) AS document
FROM snapshot_attempts
WHERE data_name = 'user/achievement'
GROUP BY source_path
