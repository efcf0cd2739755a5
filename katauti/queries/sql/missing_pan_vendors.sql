SELECT DISTINCT vendor
FROM $taxed_lines
WHERE pan = 'PAN not found'
QUALIFY bool_or(applicable = 'Yes') OVER (PARTITION BY lower(trim(vendor, $SPACE)))
