-- The messages, calls and records of every published run, per table.
-- uses: publish_backfill_requests, skill_grades, latest_replies
SELECT run_id, replace(m.data_nm, '/', '_') AS table_nm, count(DISTINCT seq) AS messages, count(*) AS calls,
    count(*) - count(call_id) AS unanswered, count(*) FILTER (is_good) AS succeeded,
    count(*) FILTER (NOT is_good) AS failed, coalesce(sum(len(records)), 0)::BIGINT AS records
FROM publish_backfill_requests m
LEFT JOIN skill_grades ON m.data_nm = 'character/skill'
LEFT JOIN latest_replies r ON r.ocid = m.ocid AND r.request_date = m.request_date AND r.data_nm = m.data_nm
    AND r.skill_grade IS NOT DISTINCT FROM grade
GROUP BY run_id, table_nm
