SELECT ledger_key, arg_max(section, seq) AS section FROM $cache_entries WHERE ledger_key IS NOT NULL GROUP BY ALL
