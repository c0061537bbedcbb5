-- The ledger entry, if any, of every id that a status change names.
SELECT DISTINCT uuid, replace(data_name, '/', '_') AS data_name, date_info, source_path,
    update_date IS NOT NULL AS is_known
FROM status_changes LEFT JOIN load_ledger USING (uuid)
