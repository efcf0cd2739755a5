WITH assessed AS (
    SELECT * REPLACE (coalesce(override_section, nullif(mapped_section, '194Q'), 'NA') AS section), 0 AS scope, 1 AS scale
    FROM $lines_with_sections
)
SELECT seq, vendor, month, amount, section, vendor_total, applicable, rate, tax, reason FROM $assessment
