-- The eleven skill grades with their positions.
SELECT grade, grade_no
FROM unnest(['0', '1', '1.5', '2', '2.5', '3', '4', 'hyperpassive', 'hyperactive', '5', '6'])
    WITH ORDINALITY AS grades(grade, grade_no)
