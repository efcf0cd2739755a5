SELECT seq, voucher_key, vendor, month, amount, prior, base, rate, tax FROM $taxed_lines WHERE section = '194Q'
