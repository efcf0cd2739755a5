SELECT *, (calculated - booked)::DECIMAL(28, 2) AS difference, abs(difference) > 1 AS flagged
FROM (
    SELECT vendor, coalesce(first(section ORDER BY month_label, section) FILTER (section IS NOT NULL), 'Unknown') AS section,
           sum(calculated)::BIGINT AS calculated, sum(booked)::DECIMAL(28, 2) AS booked
    FROM $reconcile_books
    GROUP BY vendor
)
