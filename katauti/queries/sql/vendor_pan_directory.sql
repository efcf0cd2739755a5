SELECT party_key, name, pan, pan_source, trim(pan, $SPACE)[4] IN ('P', 'p') AS individual
FROM $master_entries
QUALIFY seq = max(seq) OVER (PARTITION BY party_key)
