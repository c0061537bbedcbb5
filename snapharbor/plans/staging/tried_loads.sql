-- Each path's latest READY load.
SELECT uuid, date_info, source_path, replace(data_name, '/', '_') AS dataset
FROM load_ledger
WHERE status = 'READY'
QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY update_date DESC, uuid DESC) = 1
