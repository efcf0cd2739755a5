SELECT seq, voucher_key, ledger, voucher_type, narration FROM $lines_with_vendors WHERE vendor_source = 'none'
