-- One ledger row per attempt to collect a character list.
-- uses: snapshot_attempts
SELECT reply_id,
    md5(concat_ws(chr(10), reply_id, epoch_us(fetched_at), source_path))::UUID::VARCHAR AS uuid,
    date_info, source_path,
    CASE WHEN doc IS NULL THEN 'FAIL' ELSE 'READY' END AS status,
    left(CASE
        WHEN doc IS NOT NULL THEN ''
        WHEN http_status IS NULL THEN coalesce(error_text, '')
        WHEN http_status = 200 THEN 'invalid JSON'
        ELSE 'API request failed: ' || http_status || ', ' || coalesce(body, '')
    END, 2000) AS msg,
    len(records) AS records, is_stored
FROM snapshot_attempts
WHERE data_name = 'character/list'
