-- The runs of consecutive days that the specifications ask for, per name and endpoint.
-- uses: spec_ranges
WITH asked AS (
    SELECT DISTINCT run_id, character_name, data_nm, day::DATE AS day
    FROM (FROM spec_ranges WHERE start_date <= end_date AND end_date <= today),
        unnest(names) AS n(character_name), unnest(endpoints) AS e(data_nm),
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS d(day)
), in_runs AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY character_name, data_nm ORDER BY day))::INTEGER AS run FROM asked
)
SELECT character_name, data_nm, min(day) AS start_date, max(day) AS end_date, count(DISTINCT day) AS days,
    count(DISTINCT run_id) AS runs, count(*) - count(DISTINCT day) AS days_saved
FROM in_runs GROUP BY character_name, data_nm, run
