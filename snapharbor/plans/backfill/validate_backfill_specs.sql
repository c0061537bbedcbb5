-- Each specification's verdict and cost.
-- uses: resolve_character_names
WITH checked AS (
    SELECT *,
        CASE
            WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
            WHEN start_date > end_date THEN 'start_after_end'
            WHEN end_date > today THEN 'end_after_today'
            WHEN run_id IN (SELECT run_id FROM resolve_character_names WHERE ocid IS NULL) THEN 'unknown_name'
            ELSE 'ok'
        END AS verdict
    FROM spec_ranges
)
SELECT run_id, start_date, end_date, verdict,
    CASE WHEN verdict = 'ok' THEN len(names) * (end_date - start_date + 1) * len(endpoints) END AS messages,
    messages + 10 * len(names) * (end_date - start_date + 1)
        * len([item FOR item IN endpoints IF item = 'character/skill']) AS calls,
    ceil(messages / 5)::BIGINT AS min_seconds
FROM checked
