-- Every landed object, and whether it may be removed from the store or why it must stay.
WITH paths AS (
    SELECT source_path,
        bool_or(status NOT IN ('DONE', 'FAIL', 'SUPERSEDED')) AS is_in_use,
        max(update_date) FILTER (status = 'DONE') AS promoted_at
    FROM load_ledger
    GROUP BY source_path
)
SELECT source_path, strlen(body) AS object_bytes, promoted_at,
    CASE
        WHEN is_in_use THEN 'in_use'
        WHEN promoted_at IS NULL THEN 'never_promoted'
        WHEN modified_at > promoted_at THEN 'changed_since'
        WHEN epoch_us((SELECT max(update_date) FROM load_ledger)) - epoch_us(promoted_at) < 7 * 86400e6 THEN 'recent'
        ELSE 'purge'
    END AS verdict
FROM landed_objects LEFT JOIN paths USING (source_path)
