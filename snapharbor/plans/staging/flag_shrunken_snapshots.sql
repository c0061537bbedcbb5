-- Each staged character load against the median size of its bucket's seven loads before it.
WITH loads AS (
    SELECT uuid, split_part(source_path, '/', 1) AS bucket_name, date_info,
        (SELECT count(DISTINCT ocid) FROM staged_characters WHERE load_id = uuid) AS characters
    FROM load_ledger
    WHERE data_name = 'character/list' AND status IN ('STAGING', 'PROCESSING', 'DONE')
)
SELECT *,
    median(characters::DOUBLE) OVER (
        PARTITION BY bucket_name ORDER BY date_info, uuid ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline,
    coalesce(characters < baseline / 2, false) AS is_shrunken
FROM loads
