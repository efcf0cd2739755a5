-- The key of every name that occurs anywhere.
SELECT name, trim(regexp_replace(regexp_replace(lower(name), '[^a-z0-9' || $SPACE || ']', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS ledger_key
FROM (SELECT ledger AS name FROM daybook UNION SELECT ledger FROM section_cache)
WHERE name IS NOT NULL
