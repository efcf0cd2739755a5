SELECT source, block_no, row_no, payment_date, date_trunc('month', payment_date)::DATE AS month, vendor, pan, section,
       amounts[1] AS amount_paid, amounts[2] AS tax, found[4] AS challan_no, found[5] AS challan_date
FROM $parsed_return_rows
WHERE outcome = 'filed'
