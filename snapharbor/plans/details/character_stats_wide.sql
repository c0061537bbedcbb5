-- The first value of each stat in a character's stat document per day.
-- uses: daily_objects
WITH documents AS (
    SELECT *, json_extract(doc, '$.final_stat[*]') AS stats FROM daily_objects WHERE data_nm = 'character/stat'
), firsts AS (
    SELECT call_id, stat ->> '$.stat_name' AS name,
        CASE WHEN regexp_full_match((stat -> '$.stat_value')::VARCHAR, '"[0-9]{1,18}"')
            THEN (stat ->> '$.stat_value')::BIGINT END AS value
    FROM (SELECT call_id, unnest(stats) AS stat, generate_subscripts(stats, 1) AS place FROM documents)
    QUALIFY row_number() OVER (PARTITION BY call_id, name ORDER BY place) = 1
)
SELECT ocid, request_date, call_id,
    max(value) FILTER (name = 'strength') AS strength, max(value) FILTER (name = 'agility') AS agility,
    max(value) FILTER (name = 'intellect') AS intellect, max(value) FILTER (name = 'luck') AS luck,
    max(value) FILTER (name = 'power') AS power
FROM documents LEFT JOIN firsts USING (call_id)
GROUP BY ocid, request_date, call_id
