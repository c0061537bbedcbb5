-- The leaves of each request's latest good reply. kinds tells an array position from a key with the same digits.
-- uses: parsed_replies, json_type_names
WITH RECURSIVE latest AS (
    SELECT call_id, data_nm, doc FROM parsed_replies WHERE is_good
    QUALIFY row_number() OVER (
        PARTITION BY ocid, request_date, data_nm, skill_grade ORDER BY called_at DESC, call_id DESC) = 1
), nodes AS (
    SELECT call_id, data_nm, '' AS pointer, '' AS kinds, doc AS node FROM latest
    UNION ALL
    SELECT call_id, data_nm, pointer || '/' || replace(replace(step, '~', '~0'), '/', '~1'), kinds || kind, child
    FROM (
        SELECT *, left(json_type(node), 1) AS kind,
            unnest(json_keys(node) || range(json_array_length(node)::BIGINT)::VARCHAR[]) AS step,
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes)
)
SELECT call_id, pointer AS path, data_nm, json_type,
    CASE WHEN json_type IN ('string', 'boolean') THEN node ->> '$' END AS text_value,
    CASE WHEN json_type = 'number' THEN (node ->> '$')::DOUBLE END AS number_value,
    kinds
FROM nodes JOIN json_type_names ON sql_type = json_type(node)
WHERE len(json_keys(node)) = 0 AND json_array_length(node) = 0
