SELECT * FROM daybook WHERE voucher_key IN (SELECT voucher_key FROM $voucher_profile WHERE creditor_lines > 1)
