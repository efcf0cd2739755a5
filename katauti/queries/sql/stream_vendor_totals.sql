SELECT vendor, section, count(*) AS lines, vendor_total, (coalesce(limit1, 0) - abs(vendor_total))::DECIMAL(28, 2) AS headroom
FROM $expense_sections LEFT JOIN $clean_section_rates USING (section)
WHERE section <> 'NA'
GROUP BY ALL
