WITH lines AS (
    SELECT company_number, upper(trim(ledger, $SPACE)) AS ledger, month, amount FROM $lines_with_roles WHERE is_tax AND month IS NOT NULL
), months AS (
    SELECT company_number, ledger, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM lines GROUP BY company_number, ledger
), movements AS (
    SELECT m.*, coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS credited,
           coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS debited
    FROM months m
    LEFT JOIN lines l ON l.company_number IS NOT DISTINCT FROM m.company_number AND l.ledger = m.ledger AND l.month = m.month
    GROUP BY ALL
)
SELECT *, (sum(credited - debited) OVER (PARTITION BY company_number, ledger ORDER BY month))::DECIMAL(28, 2) AS balance
FROM movements
