WITH withheld AS (
    SELECT month, upper(trim(vendor, $SPACE)) AS vendor, sum(booked)::DECIMAL(28, 2) AS booked FROM $stream_booked_tax GROUP BY 1, 2
), books AS (
    SELECT * REPLACE (coalesce(pan, 'NA') AS pan) FROM $calculated_by_month FULL JOIN withheld USING (month, vendor)
)
SELECT month, upper(strftime(month, '%b-%y')) AS month_label, coalesce(b.vendor, f.vendor) AS vendor, pan,
       b.section AS section_books, f.section AS section_filed, amount_books, amount_filed, calculated, booked, filed,
       (booked - filed)::DECIMAL(28, 2) AS booked_less_filed, (calculated - filed)::DECIMAL(28, 2) AS calculated_less_filed,
       (amount_books - amount_filed)::DECIMAL(28, 2) AS amount_books_less_filed,
       (b.section = f.section) IS NOT TRUE AS section_differs
FROM books b FULL JOIN $filed_by_month f USING (month, pan, section)
