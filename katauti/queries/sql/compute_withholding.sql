SELECT seq, row_number() OVER (ORDER BY voucher_key, seq) AS row_no, voucher_key, ledger, ledger_group, voucher_type,
       narration, month, strftime(month, '%b-%y') AS month_label, amount, vendor, pan, section, vendor_total,
       applicable, rate, tax, reason
FROM $taxed_lines
