SELECT month, upper(trim(vendor, $SPACE)) AS vendor, upper(trim(pan, $SPACE)) AS pan, section,
       sum(amount)::DECIMAL(28, 2) AS amount_books, sum(tax)::BIGINT AS calculated
FROM $taxed_lines
WHERE applicable = 'Yes' AND month IS NOT NULL
GROUP BY 1, 2, 3, 4
