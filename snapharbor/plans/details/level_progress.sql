-- Each character's level and experience on every day between its first and last observation.
-- uses: basic_documents
WITH observations AS (
    SELECT * FROM basic_documents WHERE character_level IS NOT NULL AND character_exp IS NOT NULL
), days AS (
    SELECT ocid, unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY))::DATE AS series_date
    FROM observations GROUP BY ocid
)
SELECT d.ocid, series_date, series_date = request_date AS is_observed, character_level, character_exp,
    character_level - lag(character_level) OVER by_day AS level_gain,
    character_exp - lag(character_exp) OVER by_day AS exp_gain,
    character_exp - lag(character_exp, 7) OVER by_day AS exp_gain_7d
FROM days d ASOF JOIN observations o ON o.ocid = d.ocid AND series_date >= request_date
WINDOW by_day AS (PARTITION BY d.ocid ORDER BY series_date)
