-- Each load's state after it has met its changes one by one.
WITH RECURSIVE changes AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY changed_at, change_id) AS turn
    FROM (SELECT DISTINCT * FROM status_changes)
), states AS (
    SELECT uuid, status, update_date, 0::BIGINT AS accepted, 0::BIGINT AS refused FROM load_ledger
    UNION ALL
    SELECT uuid, if(is_legal, new_status, status), if(is_legal, changed_at, update_date),
        accepted + if(is_legal, 1, 0), refused + if(is_legal, 0, 1)
    FROM (
        SELECT s.*, c.status AS new_status, changed_at,
            s.status || '>' || c.status IN ('READY>STAGING', 'STAGING>PROCESSING', 'PROCESSING>DONE',
                'READY>FAIL', 'STAGING>FAIL', 'PROCESSING>FAIL') AS is_legal
        FROM states s JOIN changes c ON c.uuid = s.uuid AND turn = accepted + refused + 1)
)
SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY accepted + refused DESC) = 1
