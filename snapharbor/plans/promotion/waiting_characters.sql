-- The staged characters of STAGING loads that have an id.
SELECT * FROM staged_characters
WHERE ocid IS NOT NULL AND load_id IN (SELECT uuid FROM load_ledger WHERE status = 'STAGING')
