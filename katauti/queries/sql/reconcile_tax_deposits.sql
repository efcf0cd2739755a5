WITH challans AS MATERIALIZED $challan_summary,
sides AS (
    SELECT nullif(regexp_extract(upper(ledger), '(?:^|[^\pL0-9_])([0-9]{3}[A-Z]?)(?:[^\pL0-9_]|\z)', 1), '') AS section,
           date_trunc('month', voucher_date)::DATE AS month, 1 AS payments, -amount AS paid, 0 AS deductions, 0 AS claimed
    FROM $lines_with_roles
    WHERE is_tax AND amount < 0
      AND voucher_key IN (SELECT voucher_key FROM daybook WHERE lower(trim(ledger_group, $SPACE)) = 'bank accounts' AND amount > 0)
    UNION ALL
    SELECT section, date_trunc('month', deposit_date)::DATE, 0, 0, 1, f.tax
    FROM $parse_returns f JOIN challans USING (source, challan_no, challan_date)
)
SELECT *, sum(gap) OVER (PARTITION BY section ORDER BY month NULLS LAST)::DECIMAL(28, 2) AS running_gap
FROM (
    SELECT section, month, sum(payments)::BIGINT AS payments, sum(paid)::DECIMAL(28, 2) AS paid,
           sum(deductions)::BIGINT AS deductions, sum(claimed)::DECIMAL(28, 2) AS claimed,
           (sum(claimed) - sum(paid))::DECIMAL(28, 2) AS gap
    FROM sides GROUP BY section, month
)
