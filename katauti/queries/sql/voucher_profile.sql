SELECT voucher_key, count(*) AS lines, bool_or(is_expense) AS has_expense,
       count(*) FILTER (is_creditor) AS creditor_lines, count(*) FILTER (is_tax) AS tax_lines,
       first(ledger ORDER BY seq) FILTER (is_creditor AND ledger IS NOT NULL) AS first_creditor,
       first(amount ORDER BY seq) FILTER (is_tax) AS first_tax_amount,
       first(voucher_type ORDER BY seq) AS voucher_type
FROM $lines_with_roles
WHERE voucher_key IS NOT NULL
GROUP BY voucher_key
