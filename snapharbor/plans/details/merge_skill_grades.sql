-- A character's skills of a day over all grades.
-- uses: parsed_replies, skill_grades
WITH calls AS (
    SELECT * FROM parsed_replies JOIN skill_grades ON grade = skill_grade
    WHERE data_nm = 'character/skill' AND ocid IS NOT NULL
), documents AS (
    SELECT ocid, request_date, grade, doc FROM calls WHERE json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY ocid, request_date, grade ORDER BY called_at DESC, call_id DESC) = 1
), levels AS (
    SELECT ocid, request_date, skill ->> '$.skill_name' AS name,
        max(TRY_CAST(skill ->> '$.skill_level' AS BIGINT)) FILTER (json_type(skill, '$.skill_level') LIKE '%BIGINT')
            AS level
    FROM (SELECT *, unnest(json_extract(doc, '$.character_skill[*]')) AS skill FROM documents)
    WHERE json_type(skill, '$.skill_name') = 'VARCHAR'
    GROUP BY ALL
), days AS (
    SELECT ocid, request_date, coalesce(list(DISTINCT grade) FILTER (json_type(doc) = 'OBJECT'), []) AS done
    FROM calls GROUP BY ALL
)
SELECT ocid, request_date, len(done)::INTEGER AS grades_done,
    (SELECT coalesce(string_agg(grade, ',' ORDER BY grade_no), '') FROM skill_grades
        WHERE NOT list_contains(done, grade)) AS missing_grades,
    count(name) AS skills, coalesce(sum(level), 0)::BIGINT AS total_level
FROM days LEFT JOIN levels USING (ocid, request_date)
GROUP BY ocid, request_date, done
