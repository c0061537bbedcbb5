-- Every message with its calls and records, and the run that meets it when each partition arrives in two halves.
-- uses: answered_calls
SELECT partition_id, msg_offset,
    CASE WHEN row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset)
        <= count(*) OVER (PARTITION BY partition_id) // 2 THEN 1 ELSE 2 END AS run_no,
    reason IS NULL AS is_valid, count(records) AS calls, coalesce(sum(records), 0)::BIGINT AS records
FROM decoded_messages LEFT JOIN answered_calls USING (partition_id, msg_offset)
GROUP BY partition_id, msg_offset, reason
