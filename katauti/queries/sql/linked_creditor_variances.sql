WITH RECURSIVE creditors AS (
    SELECT DISTINCT voucher_key, ledger FROM $lines_with_roles WHERE is_creditor
), links AS (
    SELECT DISTINCT a.ledger AS vendor, b.ledger AS other FROM creditors a JOIN creditors b USING (voucher_key) WHERE a.ledger <> b.ledger
), reached AS (
    SELECT vendor, vendor AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (vendor) WHERE origin < other
)
SELECT group_name, count(*) AS creditors, coalesce(sum(c.tax), 0)::BIGINT AS calculated,
       coalesce(sum(b.tax), 0)::DECIMAL(28, 2) AS booked, (calculated - booked)::DECIMAL(28, 2) AS difference
FROM (SELECT vendor, min(origin) AS group_name FROM reached GROUP BY ALL)
LEFT JOIN (SELECT vendor, sum(tax) AS tax FROM $taxed_lines GROUP BY ALL) c USING (vendor)
LEFT JOIN (SELECT vendor, sum(tax) AS tax FROM $booked_tax_ledger WHERE entry_type = 'Auto' GROUP BY ALL) b USING (vendor)
GROUP BY group_name
