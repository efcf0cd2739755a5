WITH books AS (
    SELECT seq, month, tax, upper(trim(coalesce(pan, 'PAN not found'), $SPACE)) AS pan
    FROM $booked_tax_ledger LEFT JOIN $vendor_pan_directory ON party_key = replace(lower(trim(vendor, $SPACE)), ' ', '')
    WHERE entry_type = 'Auto'
)
SELECT CASE WHEN seq IS NULL THEN 'return_only' WHEN source IS NULL THEN 'books_only' ELSE 'matched' END AS status,
       pan, month, tax, seq, source, block_no, row_no
FROM (SELECT *, row_number() OVER (PARTITION BY pan, month, tax ORDER BY seq) AS nth FROM books)
FULL JOIN (SELECT *, row_number() OVER (PARTITION BY pan, month, tax ORDER BY source, block_no, row_no) AS nth FROM $parse_returns)
USING (pan, month, tax, nth)
