WITH RECURSIVE claims AS (
    SELECT DISTINCT * FROM (
        SELECT replace(lower(trim(name, $SPACE)), ' ', '') AS party_key,
               upper(unnest([trim(tax_number, $SPACE), trim(gstin, $SPACE)[3:12]])) AS pan
        FROM ledger_master
    )
    WHERE party_key IS NOT NULL AND regexp_full_match(pan, '[A-Z]{5}[0-9]{4}[A-Z]')
), reached AS (
    SELECT party_key, party_key AS origin FROM claims
    UNION
    SELECT b.party_key, origin FROM reached JOIN claims a USING (party_key) JOIN claims b ON a.pan = b.pan WHERE origin < b.party_key
)
SELECT DISTINCT party_key, group_key, count(DISTINCT party_key) OVER members AS names, count(DISTINCT pan) OVER members AS pans
FROM (SELECT party_key, min(origin) AS group_key FROM reached GROUP BY ALL) JOIN claims USING (party_key)
WINDOW members AS (PARTITION BY group_key)
