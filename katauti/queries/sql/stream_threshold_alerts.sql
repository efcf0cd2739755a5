SELECT * FROM (
    SELECT vendor, section, seq, voucher_key,
           (sum(amount) OVER (PARTITION BY vendor, section ORDER BY seq))::DECIMAL(28, 2) AS running_total, limit1
    FROM $lines_with_sections JOIN $clean_section_rates USING (section)
    WHERE vendor_source = 'party' AND limit1 > 0
)
WHERE abs(running_total) >= limit1
QUALIFY seq = min(seq) OVER (PARTITION BY vendor, section)
