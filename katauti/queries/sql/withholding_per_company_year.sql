WITH assessed AS (
    SELECT *, (year(voucher_date) - (month(voucher_date) < 4)::INT)::INT AS fiscal_year,
           (company_number, fiscal_year) AS scope, 1 AS scale
    FROM $lines_with_sections
)
SELECT company_number, fiscal_year, vendor, section, count(*) AS lines, count(*) FILTER (applicable = 'Yes') AS applicable_lines,
       sum(amount)::DECIMAL(28, 2) AS amount, sum(tax)::BIGINT AS tax
FROM $assessment
GROUP BY ALL
