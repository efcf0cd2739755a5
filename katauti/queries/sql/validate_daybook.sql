SELECT seq, issue, voucher_key
FROM (
    SELECT seq, voucher_key, voucher_key IS NULL AS missing_key, voucher_date IS NULL AS missing_date, amount IS NULL AS missing_amount,
           coalesce(trim(ledger, $SPACE), '') = '' AS missing_ledger, coalesce(folded, '') = '' AS missing_group,
           voucher_date < year_from OR voucher_date > year_to AS outside_year, is_expense AND NOT exact_expense AS group_spelling,
           seq NOT IN (SELECT seq FROM (SELECT min(seq) AS seq, * EXCLUDE (seq) FROM daybook GROUP BY ALL)) AS repeated_line
    FROM $lines_with_roles
) UNPIVOT (holds FOR issue IN (COLUMNS(* EXCLUDE (seq, voucher_key))))
WHERE holds
