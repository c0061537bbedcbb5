-- The stretches in which a character's account, name, world and class stay the same.
WITH days AS (
    SELECT *, strptime(date_info, '%Y%m%d')::DATE AS day,
        json_array(account_id, character_name, world_name, character_class)::VARCHAR AS state
    FROM staged_characters WHERE ocid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ocid, date_info
        ORDER BY loaded_at DESC, account_id DESC, character_name DESC, world_name DESC, character_class DESC) = 1
), starts AS (
    SELECT *, row_number() OVER by_day AS day_no, count(*) OVER (PARTITION BY ocid) AS all_days
    FROM days
    WINDOW by_day AS (PARTITION BY ocid ORDER BY day)
    QUALIFY state IS DISTINCT FROM lag(state) OVER by_day
)
SELECT ocid, row_number() OVER in_order AS version_no, account_id, character_name, world_name, character_class,
    day AS valid_from, lead(day) OVER in_order AS valid_to,
    coalesce(lead(day_no) OVER in_order, all_days + 1) - day_no AS days_seen
FROM starts
WINDOW in_order AS (PARTITION BY ocid ORDER BY day)
