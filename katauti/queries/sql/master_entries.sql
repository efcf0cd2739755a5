SELECT seq, name, gstin, replace(lower(trim(name, $SPACE)), ' ', '') AS party_key, pan_source,
       CASE pan_source WHEN 'tax_number' THEN tax_number WHEN 'gstin' THEN gstin[3:12] ELSE 'PAN not found' END AS pan
FROM (
    SELECT *, CASE WHEN len(regexp_extract_all(tax_number, '[0-9]')) >= 4 THEN 'tax_number'
                   WHEN length(gstin) >= 12 AND len(regexp_extract_all(gstin[3:12], '[0-9]')) >= 4 THEN 'gstin'
                   ELSE 'none' END AS pan_source
    FROM (SELECT seq, name, trim(tax_number, $SPACE) AS tax_number, trim(gstin, $SPACE) AS gstin FROM ledger_master)
)
WHERE name IS NOT NULL
