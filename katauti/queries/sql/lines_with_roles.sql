SELECT *, date_trunc('month', voucher_date)::DATE AS month,
       coalesce(ledger_group IN ('Direct Expenses', 'Indirect Expenses', 'Purchase Accounts', 'Fixed Assets'), false) AS exact_expense,
       coalesce(folded IN ('direct expenses', 'indirect expenses', 'purchase accounts', 'fixed assets'), false) AS is_expense,
       coalesce(folded IN ('sundry creditors', 'unsecured loans'), false) AS is_creditor,
       coalesce(folded = 'duties & taxes' AND upper(ledger) LIKE '%TDS%' AND upper(ledger) NOT LIKE '%SALARY%'
                AND NOT list_contains(regexp_extract_all(upper(ledger), '[\pL0-9_]+'), '192'), false) AS is_tax
FROM (SELECT *, lower(trim(ledger_group, $SPACE)) AS folded FROM daybook)
