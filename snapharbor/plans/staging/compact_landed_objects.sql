-- The parts of each landed object's path, with its size and checksum.
SELECT source_path,
    nullif(parts.bucket, '') AS bucket_name, nullif(parts.endpoint, '') AS data_name,
    nullif(parts.day, '') AS date_info,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256, modified_at
FROM (
    SELECT *,
        regexp_extract(source_path, '(?s)^([^/]+)/(.+)/([0-9]{8})_data\.json$', ['bucket', 'endpoint', 'day']) AS parts
    FROM landed_objects)
