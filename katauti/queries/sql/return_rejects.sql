SELECT source, block_no, row_no, section, vendor, outcome AS reason, cells
FROM $parsed_return_rows
WHERE outcome NOT IN ('filed', 'filler')
