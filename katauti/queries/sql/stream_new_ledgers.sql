SELECT ledger_key, arg_min(ledger, first_seq) AS ledger, min(first_seq) AS first_seq
FROM $expense_ledgers ANTI JOIN $cached_sections USING (ledger_key)
GROUP BY ledger_key
