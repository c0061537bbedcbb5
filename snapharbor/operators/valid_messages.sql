-- The queue messages that a consumer acts on.
-- uses: decoded_messages
SELECT * EXCLUDE (msg_value, reason) FROM decoded_messages WHERE reason IS NULL
