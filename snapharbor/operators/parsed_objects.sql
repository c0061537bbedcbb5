-- Every landed object. A readable one has its account records as a list.
SELECT source_path, modified_at,
    CASE
        WHEN NOT json_valid(body) THEN NULL
        WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        ELSE [body::JSON]
    END AS records
FROM landed_objects
