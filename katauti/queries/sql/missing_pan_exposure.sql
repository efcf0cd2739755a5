SELECT *, tax_without_pan - tax AS exposure
FROM (
    SELECT vendor, section, count(*) AS lines, sum(base)::DECIMAL(28, 2) AS base, sum(tax)::BIGINT AS tax,
           sum(sign(base) * floor(abs(base)::DECIMAL(28, 2) * higher_rate * 0.01 + 0.9999))::BIGINT AS tax_without_pan
    FROM (
        SELECT *, upper(trim(section, $SPACE)) AS code, greatest(rate, if(code = '194Q', 5, 20)) AS higher_rate
        FROM $taxed_lines
    )
    WHERE applicable = 'Yes' AND pan = 'PAN not found' AND code NOT IN ('', 'NA', 'NONE', 'NULL', '192')
    GROUP BY vendor, section
)
