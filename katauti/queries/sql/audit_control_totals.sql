SELECT stage, coalesce(calculated, 0)::BIGINT AS calculated, coalesce(booked, 0)::DECIMAL(28, 2) AS booked,
       CASE WHEN stage <> 'books' THEN coalesce(filed, 0) END::DECIMAL(28, 2) AS filed
FROM (
    SELECT 'inputs' AS stage, (SELECT sum(tax) FROM $taxed_lines) AS calculated,
           (SELECT sum(tax) FROM $booked_tax_ledger) AS booked, (SELECT sum(tax) FROM $parse_returns) AS filed
    UNION ALL SELECT 'books', sum(calculated), sum(booked), NULL FROM $reconcile_books
    UNION ALL SELECT 'filing', sum(calculated), sum(booked), sum(filed) FROM $reconcile_filing
)
