-- Every snapshot reply with its path, the document that it lands, and whether the store keeps that document.
WITH parsed AS (
    SELECT *, strftime(logical_date, '%Y%m%d') AS date_info,
        bucket_name || '/' || data_name || '/' || date_info || '_data.json' AS source_path,
        CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS doc
    FROM snapshot_replies
), unwrapped AS (
    SELECT *,
        CASE WHEN len(json_keys(doc)) = 1 AND json_type(json_extract(doc, '$.*')[1]) = 'ARRAY'
            THEN json_extract(doc, '$.*')[1] ELSE doc
        END AS landed
    FROM parsed
)
SELECT *,
    CASE WHEN json_type(landed) = 'ARRAY' THEN json_extract(landed, '$[*]') WHEN doc IS NOT NULL THEN [landed] END
        AS records,
    doc IS NOT NULL AND row_number() OVER (
        PARTITION BY source_path, doc IS NULL ORDER BY fetched_at DESC, reply_id DESC) = 1 AS is_stored
FROM unwrapped
