-- One row per name item of every specification.
-- uses: spec_ranges
SELECT run_id, today, generate_subscripts(names, 1) AS name_no, unnest(names) AS character_name FROM spec_ranges
