SELECT month, vendor, section, sum(earlier)::BIGINT AS tax_before, sum(later)::BIGINT AS tax_after, tax_after - tax_before AS tax_change
FROM (
    SELECT month, vendor, section, tax AS earlier, 0 AS later FROM $taxed_lines
    UNION ALL (WITH daybook AS $merge_voucher_changes SELECT month, vendor, section, 0, tax FROM $taxed_lines)
)
GROUP BY month, vendor, section
HAVING tax_change <> 0
