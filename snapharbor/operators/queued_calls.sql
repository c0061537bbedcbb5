-- One row per API call that a valid message asks for.
-- uses: valid_messages, skill_grades
SELECT valid_messages.*, coalesce(grade_no, 1)::INTEGER AS call_no, grade AS skill_grade
FROM valid_messages LEFT JOIN skill_grades ON data_nm = 'character/skill'
