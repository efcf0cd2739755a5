SELECT (SELECT count(DISTINCT ledger_key) FROM $expense_ledgers) AS ledger_keys,
       (SELECT count(*) FROM $cached_sections) AS cached_keys,
       (SELECT count(*) FROM $ledgers_to_classify) AS keys_to_classify,
       (SELECT count(DISTINCT voucher_key) FROM daybook) AS vouchers,
       (SELECT count(*) FROM $lines_with_vendors) AS expense_rows,
       (SELECT count(*) FROM $parse_returns) AS filed_rows
