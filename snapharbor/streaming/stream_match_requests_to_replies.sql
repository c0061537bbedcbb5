-- Each message's earliest reply within ten minutes.
-- uses: valid_messages
SELECT partition_id, msg_offset, call_id, http_status,
    (epoch_us(called_at) - epoch_us(published_at)) // 1000 AS lag_ms, call_id IS NULL AS timed_out
FROM valid_messages m LEFT JOIN detail_replies r
    ON r.ocid = m.ocid AND r.request_date = m.request_date AND r.data_nm = m.data_nm
    AND epoch_us(called_at) BETWEEN epoch_us(published_at) AND epoch_us(published_at) + 600000000
WHERE m.ocid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset ORDER BY called_at, call_id) = 1
