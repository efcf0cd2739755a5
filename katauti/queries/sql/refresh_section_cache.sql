WITH mapped AS (
    SELECT DISTINCT ledger_key, section, origin FROM $map_ledger_sections
), entries AS (
    SELECT seq, ledger, c.section, e.ledger_key AS ledger_norm, false AS added FROM section_cache c JOIN $cache_entries e USING (seq)
    UNION ALL
    SELECT (SELECT coalesce(max(seq), 0) FROM section_cache) + row_number() OVER (ORDER BY first_seq), ledger, section, ledger_key, true
    FROM $ledgers_to_classify JOIN mapped USING (ledger_key)
    WHERE origin = 'classifier'
)
SELECT seq, ledger, section, ledger_norm,
       CASE WHEN ledger_norm IN (SELECT ledger_key FROM mapped) THEN 'Yes' ELSE 'No' END AS in_use, added
FROM entries
