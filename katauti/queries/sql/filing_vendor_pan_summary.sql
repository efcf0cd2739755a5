SELECT *, (booked - filed)::DECIMAL(28, 2) AS booked_less_filed, (calculated - filed)::DECIMAL(28, 2) AS calculated_less_filed,
       (amount_books - amount_filed)::DECIMAL(28, 2) AS amount_books_less_filed
FROM (
    SELECT vendor, pan, coalesce(sum(amount_books), 0)::DECIMAL(28, 2) AS amount_books,
           coalesce(sum(amount_filed), 0)::DECIMAL(28, 2) AS amount_filed, coalesce(sum(calculated), 0)::BIGINT AS calculated,
           coalesce(sum(booked), 0)::DECIMAL(28, 2) AS booked, coalesce(sum(filed), 0)::DECIMAL(28, 2) AS filed
    FROM $reconcile_filing
    GROUP BY vendor, pan
)
