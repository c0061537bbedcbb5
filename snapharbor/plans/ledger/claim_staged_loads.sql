-- The ledger after its STAGING loads are claimed.
SELECT uuid, data_name, date_info, source_path,
    CASE WHEN claimed THEN 'PROCESSING' ELSE status END AS status, msg,
    CASE WHEN claimed THEN TIMESTAMPTZ '2024-03-01 12:00:00+00' ELSE update_date END AS update_date, claimed
FROM (SELECT *, status = 'STAGING' AS claimed FROM load_ledger)
