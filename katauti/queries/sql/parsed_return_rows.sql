WITH located AS (
    SELECT *, [texts[list_max([i FOR i IN range(1, len(header) + 1) IF header[i] = wanted])]
               FOR wanted IN ['Date of Payment /Credit', 'Amount of Payment /Credit', 'Amount of Tax Deducted', 'Challan No.', 'Challan Date']] AS found
    FROM $return_rows
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(found[1], '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND found[1] NOT LIKE '%0000'
                   THEN try_strptime(found[1], '%d-%m-%Y')::DATE END AS payment_date,
           [try_cast(regexp_extract(replace(replace(cell, ',', ''), chr(8722), '-'), '\A[+-]?[0-9]+(\.[0-9]+)?\z') AS DECIMAL(18, 2))
            FOR cell IN found[2:3]] AS amounts
    FROM located
)
SELECT *, CASE WHEN found[1] = '' OR found[1] ILIKE 'total%' THEN 'filler'
               WHEN NOT list_has_all(header, ['Date of Payment /Credit', 'Amount of Payment /Credit', 'Amount of Tax Deducted', 'Challan No.', 'Challan Date'])
                   THEN 'missing_header'
               WHEN list_count(found) < 5 THEN 'short_row'
               WHEN payment_date IS NULL THEN 'bad_date'
               WHEN list_count(amounts) < 2 THEN 'bad_amount'
               ELSE 'filed' END AS outcome
FROM parsed
