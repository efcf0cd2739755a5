WITH answers AS (
    SELECT ledger_key, arg_max(section, batch_id) AS section FROM $parse_classifier_replies WHERE status = 'answered' GROUP BY ALL
)
SELECT ledger, ledger_key, coalesce(c.section, a.section, 'NA') AS section,
       CASE WHEN c.section IS NOT NULL THEN 'cache' WHEN a.section IS NOT NULL THEN 'classifier' ELSE 'none' END AS origin
FROM $expense_ledgers LEFT JOIN $cached_sections c USING (ledger_key) LEFT JOIN answers a USING (ledger_key)
