SELECT voucher_key, count(*) AS lines, count(*) - count(amount) AS missing_amounts,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS credited,
       coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS debited, (credited - debited)::DECIMAL(28, 2) AS imbalance
FROM daybook
WHERE voucher_key IS NOT NULL
GROUP BY voucher_key
HAVING imbalance <> 0 OR missing_amounts > 0
