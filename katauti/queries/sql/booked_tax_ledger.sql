WITH lines AS (
    SELECT l.*, has_expense, first_creditor,
           CASE WHEN first_tax_amount < 0 THEN -abs(coalesce(amount, 0)) ELSE abs(coalesce(amount, 0)) END::DECIMAL(18, 2) AS tax
    FROM $lines_with_roles l JOIN $voucher_profile USING (voucher_key)
    WHERE tax_lines > 0
)
SELECT seq, voucher_key, month, first_creditor AS vendor, ledger AS tax_ledger, tax, 'Auto' AS entry_type
FROM lines WHERE has_expense AND is_tax AND first_creditor IS NOT NULL
UNION ALL
SELECT seq, voucher_key, month, ledger, ledger, tax, 'Fallback' FROM lines WHERE NOT has_expense AND is_creditor
