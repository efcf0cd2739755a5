SELECT month, upper(vendor) AS vendor, pan, section, sum(amount_paid)::DECIMAL(28, 2) AS amount_filed,
       sum(tax)::DECIMAL(28, 2) AS filed, count(*) AS deductions
FROM $parse_returns
GROUP BY 1, 2, 3, 4
