-- Every column of the reprocessed replies except the document, whose spelling SQL cannot fix.
-- uses: enriched_records
SELECT *, NULL AS failure FROM enriched_records
UNION ALL
SELECT call_id, 0, replace(data_nm, '/', '_'), NULL, NULL, NULL,
    left(CASE
        WHEN http_status = 200 THEN 'invalid JSON'
        WHEN http_status IS NULL THEN coalesce(error_text, '')
        ELSE 'API request failed: ' || http_status || ', ' || coalesce(body, '')
    END, 2000)
FROM parsed_replies WHERE NOT is_good
