SELECT ledger, count(*) AS lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount
FROM $lines_with_roles
WHERE is_tax
GROUP BY ledger
