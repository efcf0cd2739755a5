SELECT seq, voucher_key, vendor, ledger_key, amount, quantile_disc(abs(amount), 0.5) OVER ledger AS typical,
       count(*) OVER ledger AS ledger_lines
FROM $lines_with_vendors JOIN $ledger_keys ON name = ledger
WHERE amount <> 0
WINDOW ledger AS (PARTITION BY ledger_key)
QUALIFY ledger_lines >= 10 AND abs(amount) > 30 * typical::DECIMAL(28, 2)
