SELECT 'map_ledger_sections' AS report, count(*) AS row_count, NULL::DECIMAL(28, 2) AS total FROM $map_ledger_sections
UNION ALL (
    WITH section_cache AS $refresh_section_cache
    SELECT report, row_count, total::DECIMAL(28, 2)
    FROM (
        SELECT 'compute_withholding' AS report, count(*) AS row_count, coalesce(sum(tax), 0)::DECIMAL(28, 2) AS total FROM $taxed_lines
        UNION ALL SELECT 'unassigned_expense_lines', count(*), NULL FROM $unassigned_expense_lines
        UNION ALL SELECT 'missing_pan_vendors', count(*), NULL FROM $missing_pan_vendors
        UNION ALL SELECT 'multi_creditor_vouchers', count(*), coalesce(sum(amount), 0) FROM $multi_creditor_vouchers
        UNION ALL SELECT 'booked_tax_ledger', count(*), coalesce(sum(tax), 0) FROM $booked_tax_ledger
        UNION ALL SELECT 'unconsidered_tax_vouchers', count(*), NULL FROM $unconsidered_tax_vouchers
        UNION ALL SELECT 'reconcile_books', count(*), coalesce(sum(difference), 0) FROM $reconcile_books
        UNION ALL SELECT 'books_vendor_summary', count(*), coalesce(sum(booked), 0) FROM $books_vendor_summary
        UNION ALL SELECT 'parse_returns', count(*), coalesce(sum(tax), 0) FROM $parse_returns
        UNION ALL SELECT 'reconcile_filing', count(*), coalesce(sum(calculated), 0) FROM $reconcile_filing
        UNION ALL SELECT 'filing_vendor_pan_summary', count(*), coalesce(sum(filed), 0) FROM $filing_vendor_pan_summary
    )
)
