WITH due AS (
    SELECT month, vendor, section, sum(tax) AS tax FROM $taxed_lines WHERE applicable = 'Yes' AND month IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT month, strftime(month, '%b-%y') AS month_label, vendor, section, coalesce(tax, 0)::BIGINT AS calculated,
           coalesce(booked, 0)::DECIMAL(28, 2) AS booked
    FROM due FULL JOIN $stream_booked_tax USING (month, vendor)
)
SELECT *, (calculated - booked)::DECIMAL(28, 2) AS difference, abs(difference) > 1 AS flagged FROM paired
