SELECT *, lag(voucher_key) OVER alike AS previous_voucher_key, (bill_date - lag(bill_date) OVER alike)::INT AS days_apart
FROM (
    SELECT voucher_key, lower(trim(vendor, $SPACE)) AS vendor_key, min(voucher_date) AS bill_date, sum(amount)::DECIMAL(28, 2) AS amount
    FROM $lines_with_vendors
    WHERE vendor_source <> 'none'
    GROUP BY 1, 2
)
WHERE bill_date IS NOT NULL AND amount > 0
WINDOW alike AS (PARTITION BY vendor_key, amount ORDER BY bill_date, voucher_key)
QUALIFY days_apart <= 7
