-- Each partition's messages in batches of five, with their calls and start times.
-- uses: decoded_messages
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) + 4) // 5 AS batch_no
    FROM decoded_messages
), batches AS (
    SELECT partition_id, batch_no, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS commit_offset,
        count(*) AS messages,
        sum(CASE WHEN reason IS NOT NULL THEN 0 WHEN data_nm = 'character/skill' THEN 11 ELSE 1 END)::BIGINT AS calls
    FROM numbered GROUP BY partition_id, batch_no
)
SELECT *, coalesce(sum(greatest(ceil(calls / 5), 1)) OVER earlier, 0)::BIGINT AS start_second
FROM batches
WINDOW earlier AS (PARTITION BY partition_id ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
