-- Every character-level reply. A good one has its JSON in doc and its records as a list.
WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS doc FROM detail_replies
)
SELECT *, doc IS NOT NULL AS is_good,
    CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') WHEN doc IS NOT NULL THEN [doc] END AS records,
    (timezone('UTC', called_at) + INTERVAL 9 HOUR)::DATE AS call_day
FROM parsed
