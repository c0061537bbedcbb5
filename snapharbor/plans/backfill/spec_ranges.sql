-- Every specification with its day of triggering, its bounds and its lists.
SELECT run_id, (timezone('UTC', triggered_at) + INTERVAL 9 HOUR)::DATE AS today,
    CASE
        WHEN coalesce(from_date, '') = '' THEN today
        WHEN regexp_full_match(from_date, '\d{4}-\d\d?-\d\d?') AND from_date >= '0001' THEN TRY_CAST(from_date AS DATE)
    END AS start_date,
    CASE
        WHEN coalesce(to_date, '') = '' THEN today
        WHEN regexp_full_match(to_date, '\d{4}-\d\d?-\d\d?') AND to_date >= '0001' THEN TRY_CAST(to_date AS DATE)
    END AS end_date,
    string_split(character_name, ',') AS names,
    CASE WHEN coalesce(data_nm, '') = '' THEN (SELECT list(data_nm ORDER BY catalog_no) FROM endpoint_catalog)
        ELSE string_split(data_nm, ',')
    END AS endpoints
FROM backfill_specs
