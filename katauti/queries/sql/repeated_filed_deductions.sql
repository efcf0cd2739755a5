SELECT pan, section, payment_date, amount_paid, tax, count(*) AS copies, count(DISTINCT source) AS sources,
       (sum(tax) - tax)::DECIMAL(28, 2) AS excess_tax
FROM $parse_returns
WHERE pan IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING copies > 1
