SELECT table_name, lookup_key, count(*) AS entries, count(DISTINCT value) > 1 AS conflicting, max(seq) AS winning_seq
FROM (
    SELECT 'ledger_master' AS table_name, party_key AS lookup_key, seq, [pan] AS value FROM $master_entries
    UNION ALL SELECT 'section_cache', ledger_key, seq, [section] FROM $cache_entries
    UNION ALL SELECT 'section_rates', section, seq, [rate, rate_individual, limit1, limit2]::VARCHAR[] FROM $rate_entries
    UNION ALL SELECT 'vendor_overrides', lower(trim(vendor, $SPACE)), seq, [applicable, section, reason] FROM vendor_overrides
)
WHERE lookup_key IS NOT NULL
GROUP BY ALL
HAVING entries > 1
