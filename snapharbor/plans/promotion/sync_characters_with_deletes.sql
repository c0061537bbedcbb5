-- The promoted characters, each with the first later snapshot of its account, if there is one.
-- uses: promote_characters
SELECT ocid, account_id, character_name, date_info AS last_seen, deleted_on IS NOT NULL AS is_deleted, deleted_on
FROM (
    SELECT *, (
        SELECT min(w.date_info) FROM waiting_characters w
        WHERE w.account_id = p.account_id AND w.date_info > p.date_info) AS deleted_on
    FROM promote_characters p)
