-- Every unknown name with each known name within one edit. Texts are compared as lists of code points.
-- uses: resolve_character_names
WITH spellings AS (
    SELECT character_name AS name, NULL AS ocid, count(DISTINCT run_id) AS runs
    FROM resolve_character_names WHERE ocid IS NULL AND trim(character_name, ' ') <> '' GROUP BY character_name
    UNION ALL
    SELECT character_name, min(ocid), NULL
    FROM target_characters WHERE ocid IS NOT NULL AND character_name IS NOT NULL GROUP BY character_name
), folded AS (
    SELECT *, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
        [left(text, i - 1) || substr(text, i + 1) FOR i IN generate_series(1, length(text))] AS shortened
    FROM spellings
)
SELECT t.name AS typed_name, k.name AS suggested_name, k.ocid, (t.text <> k.text)::INTEGER AS edits, t.runs
FROM (FROM folded WHERE ocid IS NULL) t JOIN (FROM folded WHERE ocid IS NOT NULL) k
    ON list_contains(t.shortened, k.text)
    OR list_contains(k.shortened, t.text)
    OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(t.shortened, k.shortened)])
