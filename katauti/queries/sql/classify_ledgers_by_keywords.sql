WITH rules AS (
    SELECT seq, coalesce(nullif(trim(section, $SPACE), ''), 'NA') AS section,
           trim(regexp_replace(regexp_replace(lower(keyword), '[^a-z0-9' || $SPACE || ']', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS phrase
    FROM section_keywords
)
SELECT ledger_key, coalesce(arg_min(r.section, r.seq), 'NA') AS section, min(r.seq) AS rule_seq, c.section AS cached_section
FROM $expense_ledgers
LEFT JOIN $cached_sections c USING (ledger_key)
LEFT JOIN rules r ON phrase <> '' AND contains(' ' || ledger_key || ' ', ' ' || phrase || ' ')
GROUP BY ledger_key, c.section
