-- The invalid queue messages.
-- uses: decoded_messages
SELECT partition_id, msg_offset, reason, octet_length(msg_value) AS value_bytes
FROM decoded_messages WHERE reason IS NOT NULL
