SELECT u.ledger_key, c.ledger_key AS cached_key,
       len(list_intersect(u.words, c.words)) / len(list_distinct(u.words || c.words)) AS similarity, c.section
FROM (SELECT *, string_split(ledger_key, ' ') AS words FROM $ledgers_to_classify WHERE ledger_key <> '') u
JOIN (SELECT *, regexp_extract_all(ledger_key, '[^ ]+') AS words FROM $cached_sections) c ON list_has_any(u.words, c.words)
WHERE similarity >= 0.6
