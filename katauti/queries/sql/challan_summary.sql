SELECT source, challan_no, challan_date, count(*) AS deductions, count(DISTINCT pan) AS taxpayers, sum(tax)::DECIMAL(28, 2) AS tax,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment,
       CASE WHEN regexp_full_match(challan_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND challan_date NOT LIKE '%0000'
            THEN try_strptime(challan_date, '%d-%m-%Y')::DATE END AS deposit_date,
       (deposit_date - first_payment)::INT AS days_to_deposit
FROM $parse_returns
GROUP BY source, challan_no, challan_date
