SELECT upper(trim(pan, $SPACE)) AS pan, section, count(DISTINCT vendor) AS names, sum(amount)::DECIMAL(28, 2) AS pooled_total,
       count(*) FILTER (reason = 'Below Limits') AS untaxed_lines,
       (sum(amount) FILTER (reason = 'Below Limits'))::DECIMAL(28, 2) AS untaxed_amount
FROM $taxed_lines JOIN $clean_section_rates USING (section)
WHERE pan <> 'PAN not found'
GROUP BY 1, 2, limit1
HAVING names >= 2 AND untaxed_lines >= 1 AND abs(pooled_total) >= limit1
