-- The folded names that two or more characters bear.
WITH bearers AS (
    SELECT ocid, character_name, count(DISTINCT ocid) OVER (PARTITION BY character_name) AS exact_bearers,
        translate(trim(nfc_normalize(character_name), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS name_key
    FROM target_characters WHERE ocid IS NOT NULL AND character_name IS NOT NULL
)
SELECT name_key, count(DISTINCT ocid) AS characters, count(DISTINCT character_name) AS spellings,
    min(ocid) AS first_ocid, max(exact_bearers) > 1 AS collides_exactly
FROM bearers GROUP BY name_key HAVING count(DISTINCT ocid) > 1
