-- Every queued call with its latest recorded reply, if any.
-- uses: queued_calls, latest_replies
SELECT partition_id, msg_offset, call_id, coalesce(len(records), 0) AS records
FROM queued_calls q LEFT JOIN latest_replies r ON r.ocid IS NOT DISTINCT FROM q.ocid
    AND r.request_date = q.request_date AND r.data_nm = q.data_nm AND r.skill_grade IS NOT DISTINCT FROM q.skill_grade
