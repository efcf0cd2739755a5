SELECT seq, issue, name, pan
FROM (
    SELECT e.seq, e.name, upper(e.pan) AS pan, NOT regexp_full_match(upper(e.pan), '[A-Z]{5}[0-9]{4}[A-Z]') AS malformed,
           e.pan_source = 'tax_number' AND length(gstin) >= 12 AND upper(gstin[3:12]) <> upper(e.pan) AS gstin_differs,
           upper(d.pan) <> upper(e.pan) AS shadowed
    FROM $master_entries e JOIN $vendor_pan_directory d USING (party_key)
    WHERE e.pan_source <> 'none'
) UNPIVOT (holds FOR issue IN (malformed, gstin_differs, shadowed))
WHERE holds
