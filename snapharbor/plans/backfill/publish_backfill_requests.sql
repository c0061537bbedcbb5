-- One message per name, day and endpoint of every specification that passes.
-- uses: validate_backfill_specs
WITH days AS (
    SELECT run_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS request_date
    FROM validate_backfill_specs WHERE verdict = 'ok'
), asked AS (
    SELECT run_id, unnest(endpoints) AS data_nm, generate_subscripts(endpoints, 1) AS endpoint_no FROM spec_ranges
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY name_no, request_date, endpoint_no) AS seq,
    'character_info' AS msg_key, ocid, request_date, data_nm
FROM days JOIN resolve_character_names USING (run_id) JOIN asked USING (run_id)
