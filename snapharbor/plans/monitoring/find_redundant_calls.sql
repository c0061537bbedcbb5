-- The calls that came after a good reply to the same request, fetched once the requested day was over.
-- uses: parsed_replies
SELECT caller, data_nm, count(*) AS calls, count(*) FILTER (called_at > settled_at) AS redundant_calls,
    redundant_calls / calls AS redundant_share
FROM (
    SELECT *, min(called_at) FILTER (is_good AND call_day > request_date)
        OVER (PARTITION BY ocid, request_date, data_nm, skill_grade) AS settled_at
    FROM parsed_replies)
GROUP BY caller, data_nm
