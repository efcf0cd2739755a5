SELECT voucher_key, coalesce(c.tax, 0)::BIGINT AS calculated, coalesce(b.tax, 0)::DECIMAL(28, 2) AS booked,
       (calculated - booked)::DECIMAL(28, 2) AS difference,
       CASE WHEN booked = 0 THEN 'not_withheld' WHEN calculated = 0 THEN 'not_due'
            WHEN difference > 0 THEN 'short' ELSE 'excess' END AS finding
FROM (SELECT voucher_key, sum(tax) AS tax FROM $taxed_lines GROUP BY ALL) c
FULL JOIN (SELECT voucher_key, sum(tax) AS tax FROM $booked_tax_ledger WHERE entry_type = 'Auto' GROUP BY ALL) b USING (voucher_key)
WHERE abs(difference) > 1
