-- Stretches of daily documents with equal content. Two documents are equal if their leaves outside the date are.
-- uses: upsert_detail_documents, document_leaves
WITH contents AS (
    SELECT call_id,
        list(json_array(path, kinds, json_type, text_value, number_value + 0)::VARCHAR ORDER BY path) AS leaves
    FROM document_leaves
    WHERE NOT regexp_matches(path, '^/date(/|$)') AND NOT (path = '' AND json_type = 'object')
    GROUP BY call_id
), compared AS (
    SELECT *, coalesce(leaves, []) IS DISTINCT FROM lag(coalesce(leaves, [])) OVER (
        PARTITION BY ocid, data_nm, skill_grade ORDER BY request_date) AS is_new
    FROM upsert_detail_documents LEFT JOIN contents USING (call_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY ocid, data_nm, skill_grade ORDER BY request_date) AS version
    FROM compared
)
SELECT ocid, data_nm, skill_grade, min(request_date) AS first_date, max(request_date) AS last_date,
    count(*) AS documents, arg_min(call_id, request_date) AS call_id
FROM numbered GROUP BY ocid, data_nm, skill_grade, version
