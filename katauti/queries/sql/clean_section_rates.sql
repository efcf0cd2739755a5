SELECT * EXCLUDE (seq) FROM $rate_entries QUALIFY seq = max(seq) OVER (PARTITION BY section)
