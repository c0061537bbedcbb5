-- Each partition's runs of messages that follow one another by less than ten seconds.
WITH pauses AS (
    SELECT *, epoch_us(published_at) - epoch_us(lag(published_at) OVER (
        PARTITION BY partition_id ORDER BY published_at)) AS pause
    FROM request_queue
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 10000000) OVER (PARTITION BY partition_id ORDER BY published_at) AS session_no
    FROM pauses
)
SELECT partition_id, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS messages,
    max(msg_offset) + 1 AS commit_offset
FROM numbered GROUP BY partition_id, session_no
