-- The twenty replies of each endpoint and status whose ids have the smallest hashes.
SELECT call_id, data_nm, http_status, body, count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 20) AS weight
FROM detail_replies
WINDOW stratum AS (PARTITION BY data_nm, http_status)
QUALIFY row_number() OVER (stratum ORDER BY sha256(call_id::VARCHAR)) <= 20
