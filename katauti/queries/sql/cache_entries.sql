SELECT c.seq, coalesce(c.ledger_norm, k.ledger_key) AS ledger_key,
       CASE WHEN trim(c.section, $SPACE) <> '' THEN c.section ELSE 'NA' END AS section
FROM section_cache c LEFT JOIN $ledger_keys k ON k.name = c.ledger
