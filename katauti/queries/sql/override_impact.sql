WITH assessed AS (
    SELECT *, 'with' AS scope, 1 AS scale FROM $lines_with_sections
    UNION ALL
    SELECT * REPLACE (mapped_section AS section, NULL AS override_applicable), 'without', 1 FROM $lines_with_sections
), taxed AS $assessment
SELECT o.vendor_key, o.seq AS override_seq, count(l.seq) AS lines, count(*) FILTER (l.tax <> p.tax) AS lines_changed,
       coalesce(sum(l.tax), 0)::BIGINT AS tax_with, coalesce(sum(p.tax), 0)::BIGINT AS tax_without,
       tax_with - tax_without AS tax_change
FROM $overrides_in_force o
LEFT JOIN taxed l ON l.scope = 'with' AND l.override_key = o.vendor_key
LEFT JOIN taxed p ON p.scope = 'without' AND p.seq = l.seq
GROUP BY o.vendor_key, o.seq
