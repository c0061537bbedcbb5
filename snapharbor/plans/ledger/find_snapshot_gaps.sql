-- The runs of expected days on which a collector has only failures or nothing.
WITH loads AS (
    SELECT split_part(source_path, '/', 1) AS bucket_name, data_name, strptime(date_info, '%Y%m%d')::DATE AS day, status
    FROM load_ledger WHERE data_name IN ('character/list', 'user/achievement')
), expected AS (
    SELECT bucket_name, data_name,
        unnest(generate_series(min(day), (SELECT max(day) FROM loads), INTERVAL 1 DAY))::DATE AS day
    FROM loads GROUP BY bucket_name, data_name
), missing AS (
    SELECT bucket_name, data_name, day, count(status) AS failures,
        day - (row_number() OVER (PARTITION BY bucket_name, data_name ORDER BY day))::INTEGER AS run
    FROM expected LEFT JOIN loads USING (bucket_name, data_name, day)
    GROUP BY bucket_name, data_name, day
    HAVING count(*) FILTER (status <> 'FAIL') = 0
)
SELECT bucket_name, data_name, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days,
    sum(failures)::BIGINT AS failed_attempts
FROM missing GROUP BY bucket_name, data_name, run
