SELECT row_number() OVER (
           ORDER BY section <> '194Q', if(section = '194Q', vendor, NULL), if(section = '194Q', month, NULL) NULLS LAST, row_no
       ) AS position,
       row_no, vendor, month, section, amount, tax, narration, reason
FROM $compute_withholding
