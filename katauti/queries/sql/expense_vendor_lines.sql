SELECT seq, voucher_key, ledger, month, amount, vendor, vendor_source, coalesce(pan, 'PAN not found') AS pan
FROM $lines_with_vendors LEFT JOIN $vendor_pan_directory ON party_key = replace(lower(trim(vendor, $SPACE)), ' ', '')
