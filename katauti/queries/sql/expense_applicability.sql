SELECT seq, section, applicable, reason, rate FROM $taxed_lines
