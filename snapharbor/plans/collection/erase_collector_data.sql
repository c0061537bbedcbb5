-- What each table loses and keeps per day when the collectors that were refused with status 403 are erased.
WITH buckets AS (
    SELECT split_part(source_path, '/', 1) FROM load_ledger WHERE starts_with(msg, 'API request failed: 403,')
), loads AS (
    SELECT uuid FROM load_ledger WHERE split_part(source_path, '/', 1) IN (FROM buckets)
), held AS (
    SELECT 'staged_characters' AS table_name, date_info, load_id, account_id, ocid FROM staged_characters
    UNION ALL SELECT 'target_characters', date_info, load_id, account_id, ocid FROM target_characters
    UNION ALL SELECT 'staged_achievements', date_info, load_id, account_id, NULL FROM staged_achievements
    UNION ALL SELECT 'target_achievements', date_info, load_id, account_id, NULL FROM target_achievements
), marked AS (
    SELECT *, coalesce(load_id IN (FROM loads)
        OR account_id IN (SELECT account_id FROM held WHERE load_id IN (FROM loads)), false) AS is_erased
    FROM held
), everything AS (
    SELECT table_name, date_info AS day, is_erased FROM marked
    UNION ALL SELECT 'load_ledger', date_info, uuid IN (FROM loads) FROM load_ledger
    UNION ALL
    SELECT 'landed_objects', strftime(make_timestamp(epoch_us(modified_at)) + INTERVAL 9 HOUR, '%Y%m%d'),
        split_part(source_path, '/', 1) IN (FROM buckets)
    FROM landed_objects
    UNION ALL
    SELECT 'detail_replies', strftime(request_date, '%Y%m%d'),
        coalesce(ocid IN (SELECT ocid FROM marked GROUP BY ocid HAVING bool_and(is_erased)), false)
    FROM detail_replies
)
SELECT table_name, day, count(*) FILTER (is_erased) AS rows_erased, count(*) FILTER (NOT is_erased) AS rows_left
FROM everything GROUP BY ALL
