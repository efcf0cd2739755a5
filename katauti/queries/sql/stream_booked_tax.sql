SELECT month, vendor, count(*) AS entries, sum(tax)::DECIMAL(28, 2) AS booked,
       coalesce(sum(tax) FILTER (entry_type = 'Fallback'), 0)::DECIMAL(28, 2) AS fallback
FROM $booked_tax_ledger
WHERE month IS NOT NULL AND vendor IS NOT NULL
GROUP BY ALL
