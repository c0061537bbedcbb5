-- The basic, popularity and floor-record documents of a character and day, side by side.
-- uses: basic_documents
WITH days AS (
    SELECT ocid, request_date, count(*)::INTEGER AS documents FROM daily_objects
    WHERE data_nm IN ('character/basic', 'character/popularity', 'character/dojang') GROUP BY ALL
), popularity AS (
    SELECT ocid, request_date,
        CASE WHEN json_type(doc, '$.popularity') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.popularity' AS BIGINT) END
            AS popularity
    FROM daily_objects WHERE data_nm = 'character/popularity'
), floors AS (
    SELECT ocid, request_date,
        CASE WHEN json_type(doc, '$.best_floor') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.best_floor' AS BIGINT) END
            AS best_floor,
        CASE WHEN json_type(doc, '$.best_time') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.best_time' AS BIGINT) END
            AS best_time
    FROM daily_objects WHERE data_nm = 'character/dojang'
)
SELECT * FROM days
LEFT JOIN basic_documents USING (ocid, request_date)
LEFT JOIN popularity USING (ocid, request_date)
LEFT JOIN floors USING (ocid, request_date)
