-- The URL of every queued call. DuckDB's encoding is corrected where it differs from that of HTML forms.
-- uses: queued_calls
SELECT partition_id, msg_offset, call_no, skill_grade,
    concat_ws('?', 'https://api.game.invalid/v1/' || data_nm, nullif(concat_ws('&',
        'ocid=' || replace(replace(replace(url_encode(ocid), '%20', '+'), '%2A', '*'), '~', '%7E'),
        'date=' || nullif(request_date, DATE '2024-03-01'),
        'character_skill_grade=' || skill_grade), '')) AS url
FROM queued_calls
