SELECT seq, vendor, amount, mapped_section, section,
       CASE WHEN section <> 'NA' THEN sum(amount) OVER (PARTITION BY vendor, section) END::DECIMAL(28, 2) AS vendor_total
FROM $lines_with_sections
