-- Each endpoint's top-level fields by JSON type.
-- uses: parsed_replies, json_type_names
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY data_nm) AS all_records
    FROM (SELECT data_nm, request_date, unnest(records) AS record FROM parsed_replies)
    WHERE json_type(record) = 'OBJECT'
), members AS (
    SELECT *, unnest(json_keys(record)) AS field, unnest(json_extract(record, '$.*')) AS value FROM objects
)
SELECT data_nm, field, json_type, count(*) AS records, count(*) / any_value(all_records) AS share,
    min(request_date) AS first_date, max(request_date) AS last_date,
    count(*) FILTER (json_type <> 'null') OVER (PARTITION BY data_nm, field) > 1 AS is_mixed
FROM members JOIN json_type_names ON sql_type = json_type(value)
GROUP BY data_nm, field, json_type
