SELECT source, block_no, row_no, section, vendor, pan FROM $return_rows
