SELECT *, (calculated - booked)::DECIMAL(28, 2) AS difference, abs(difference) > 1 AS flagged
FROM (
    SELECT month, vendor, section, calculated,
           CASE WHEN section > min(section) OVER (PARTITION BY month, vendor) THEN 0 ELSE booked END AS booked
    FROM $reconcile_books
)
