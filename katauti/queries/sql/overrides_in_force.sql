SELECT lower(trim(vendor, $SPACE)) AS vendor_key, seq, nullif(trim(section, $SPACE), '') AS section,
       lower(trim(applicable, $SPACE)) AS applicable, nullif(trim(reason, $SPACE), '') AS reason
FROM vendor_overrides
WHERE vendor IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY vendor_key)
