-- The calls, failures, documents and bytes of each table.
-- uses: parsed_replies
SELECT replace(data_nm, '/', '_') AS table_nm, count(*) AS calls, count(*) FILTER (NOT is_good) AS failed,
    coalesce(sum(len(records)), 0)::BIGINT AS documents,
    coalesce(sum(strlen(body)) FILTER (is_good), 0)::BIGINT AS body_bytes
FROM parsed_replies GROUP BY table_nm
