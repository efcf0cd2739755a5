SELECT section, (row_number() OVER (PARTITION BY section ORDER BY abs(calculated - filed) DESC, pan))::INT AS position,
       pan, vendor, calculated, filed, (calculated - filed)::DECIMAL(28, 2) AS difference
FROM (
    SELECT section, pan, min(vendor) AS vendor, sum(calculated)::BIGINT AS calculated, sum(filed)::DECIMAL(28, 2) AS filed
    FROM $due_and_reported
    WHERE pan <> 'PAN NOT FOUND'
    GROUP BY ALL
)
WHERE abs(difference) > 1
QUALIFY position <= 10
