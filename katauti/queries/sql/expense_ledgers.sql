SELECT ledger, ledger_key, min(seq) AS first_seq FROM $lines_with_roles JOIN $ledger_keys ON name = ledger WHERE exact_expense GROUP BY ALL
