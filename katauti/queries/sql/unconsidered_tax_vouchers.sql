SELECT voucher_key, voucher_type FROM $voucher_profile ANTI JOIN $booked_tax_ledger USING (voucher_key) WHERE tax_lines > 0
