WITH withheld AS (
    SELECT month, upper(trim(vendor, $SPACE)) AS vendor, sum(booked)::DECIMAL(28, 2) AS booked FROM $stream_booked_tax GROUP BY 1, 2
), books AS MATERIALIZED (
    SELECT month, vendor, coalesce(pan, 'NA') AS pan, section, amount_books, calculated,
           booked * (row_number() OVER (PARTITION BY month, vendor ORDER BY section, pan) = 1)::TINYINT AS booked
    FROM $calculated_by_month FULL JOIN withheld USING (month, vendor)
), reported AS MATERIALIZED $filed_by_month,
pairs AS (
    SELECT b.*, f.section AS section_filed, amount_filed, filed,
           row_number() OVER (PARTITION BY month, pan, section, f.vendor ORDER BY b.vendor IS DISTINCT FROM f.vendor, b.vendor) = 1 AS receives
    FROM books b LEFT JOIN reported f USING (month, pan, section)
), report AS (
    SELECT month, vendor, pan, section AS section_books, section_filed, amount_books, calculated, booked,
           sum(amount_filed * receives::TINYINT) AS amount_filed, sum(filed * receives::TINYINT) AS filed
    FROM pairs GROUP BY ALL
    UNION ALL BY NAME
    SELECT month, vendor, pan, section AS section_filed, amount_filed, filed FROM reported ANTI JOIN books USING (month, pan, section)
)
SELECT month, upper(strftime(month, '%b-%y')) AS month_label, vendor, pan, section_books, section_filed, amount_books,
       amount_filed::DECIMAL(28, 2) AS amount_filed, calculated, booked::DECIMAL(28, 2) AS booked, filed::DECIMAL(28, 2) AS filed,
       (booked - filed)::DECIMAL(28, 2) AS booked_less_filed, (calculated - filed)::DECIMAL(28, 2) AS calculated_less_filed,
       (amount_books - amount_filed)::DECIMAL(28, 2) AS amount_books_less_filed,
       (section_books = section_filed) IS NOT TRUE AS section_differs
FROM report
