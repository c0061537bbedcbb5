-- One row per item and bonus of a character's equipment document per day.
-- uses: daily_objects
WITH items AS (
    SELECT ocid, request_date, unnest(worn) AS item, generate_subscripts(worn, 1) AS item_no
    FROM (SELECT *, json_extract(doc, '$.item_equipment[*]') AS worn FROM daily_objects)
    WHERE data_nm = 'character/item-equipment'
), bonuses AS (
    SELECT ocid, request_date, item_no, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, json_extract(item, '$.option.bonuses[*]') AS listed FROM items)
)
SELECT ocid, request_date, item_no, coalesce(place, 0) AS bonus_no,
    CASE WHEN json_type(item, '$.slot') = 'VARCHAR' THEN item ->> '$.slot' END AS slot,
    CASE WHEN json_type(item, '$.item_name') = 'VARCHAR' THEN item ->> '$.item_name' END AS item_name,
    CASE WHEN json_type(item, '$.stars') LIKE '%BIGINT' THEN TRY_CAST(item ->> '$.stars' AS BIGINT) END AS stars,
    CASE WHEN json_type(item, '$.option.attack') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> '$.option.attack' AS BIGINT) END AS attack,
    CASE WHEN json_type(entry) = 'VARCHAR' THEN entry ->> '$' END AS bonus
FROM items LEFT JOIN bonuses USING (ocid, request_date, item_no)
