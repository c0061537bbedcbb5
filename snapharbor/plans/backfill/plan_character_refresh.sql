-- The covered days of every known character and catalog endpoint.
-- uses: parsed_replies, skill_grades
WITH covered AS (
    SELECT ocid, data_nm, request_date
    FROM parsed_replies LEFT JOIN skill_grades ON grade = skill_grade
    WHERE is_good AND request_date <= DATE '2024-03-01'
    GROUP BY ALL
    HAVING data_nm <> 'character/skill' OR count(DISTINCT grade) = 11
), wanted AS (
    SELECT DISTINCT ocid, unnest((SELECT list(data_nm) FROM endpoint_catalog)) AS data_nm
    FROM target_characters WHERE ocid IS NOT NULL
)
SELECT ocid, data_nm, count(request_date) AS covered_days, max(request_date) AS last_covered,
    DATE '2024-03-01' - last_covered AS days_behind, last_covered - min(request_date) + 1 - covered_days AS holes
FROM wanted LEFT JOIN covered USING (ocid, data_nm)
GROUP BY ocid, data_nm
