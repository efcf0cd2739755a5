WITH filed AS MATERIALIZED $parse_returns,
rated AS MATERIALIZED (
    SELECT *, sign(amount_paid * rate) * floor(abs(amount_paid::DECIMAL(28, 2) * rate * 0.01) + 0.9999) AS full_tax
    FROM (
        SELECT source, block_no, row_no, vendor, pan, section, amount_paid, tax,
               if(pan[4] = 'P', rate_individual, rate) AS rate
        FROM filed LEFT JOIN $clean_section_rates USING (section)
    )
)
SELECT * EXCLUDE (full_tax), if(section = '194Q' AND sign(tax) * sign(full_tax) < 0, 0, full_tax)::BIGINT AS expected_tax,
       (expected_tax - tax)::DECIMAL(28, 2) AS shortfall,
       CASE WHEN rate IS NULL THEN 'no_rule' WHEN shortfall > 0 THEN 'short' ELSE 'excess' END AS finding
FROM rated
WHERE rate IS NULL OR abs(shortfall) > 1 AND (section <> '194Q' OR abs(tax) > abs(expected_tax))
