-- Per queue partition, the offsets that are missing and the messages that stand behind a more recent one.
WITH messages AS (
    SELECT partition_id, msg_offset, epoch_us(published_at) AS micros,
        max(micros) OVER (PARTITION BY partition_id ORDER BY msg_offset) - micros AS delay
    FROM request_queue
)
SELECT partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - count(*) AS missing_offsets,
    count(*) FILTER (delay > 0) AS late_messages,
    (max(delay) + 999999) // 1000000 AS max_delay_seconds
FROM messages
GROUP BY partition_id
