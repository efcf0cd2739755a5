SELECT l.* REPLACE (coalesce(-l.amount, 0)::DECIMAL(18, 2) AS amount),
       CASE WHEN trim(party, $SPACE) <> '' AND party <> 'Unassigned' THEN 'party'
            WHEN first_creditor IS NOT NULL THEN 'creditor' ELSE 'none' END AS vendor_source,
       CASE vendor_source WHEN 'party' THEN party WHEN 'creditor' THEN first_creditor ELSE 'Unassigned' END AS vendor
FROM $lines_with_roles l JOIN $voucher_profile v USING (voucher_key)
WHERE exact_expense
