-- Every ocid with the smallest ocid that it can reach through shared accounts and names.
WITH RECURSIVE seen AS (
    SELECT DISTINCT ocid, account_id, character_name
    FROM (FROM staged_characters UNION ALL BY NAME FROM target_characters) WHERE ocid IS NOT NULL
), reach AS (
    SELECT ocid, ocid AS reached FROM seen
    UNION
    SELECT reach.ocid, other.ocid
    FROM reach JOIN seen own ON own.ocid = reached
    JOIN seen other ON other.account_id = own.account_id AND other.character_name = own.character_name
)
SELECT reach.ocid, min(reached) AS identity_id, count(DISTINCT reached) AS ocids,
    count(DISTINCT character_name) AS names
FROM reach JOIN seen ON seen.ocid = reached
GROUP BY reach.ocid
