SELECT DISTINCT vendor, replace(lower(trim(vendor, $SPACE)), ' ', '') AS typed_key
FROM $lines_with_vendors
WHERE vendor <> 'Unassigned' AND typed_key NOT IN (SELECT party_key FROM $vendor_pan_directory)
