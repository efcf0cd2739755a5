WITH months AS (
    SELECT pan, section, month, sum(calculated - filed)::DECIMAL(28, 2) AS difference,
           (sum(sum(calculated - filed)) OVER (PARTITION BY pan, section ORDER BY month))::DECIMAL(28, 2) AS running_difference
    FROM $due_and_reported
    WHERE pan <> 'PAN NOT FOUND'
    GROUP BY pan, section, month
)
SELECT m.*, CASE WHEN abs(m.running_difference) <= 1 THEN 'clear' WHEN count(c.month) > 0 THEN 'timing' ELSE 'open' END AS status,
       min(c.month) AS cleared_month
FROM months m
LEFT JOIN months c ON c.pan = m.pan AND c.section = m.section AND c.month > m.month
                  AND abs(c.running_difference) <= 1 AND abs(m.running_difference) > 1
GROUP BY 1, 2, 3, 4, 5
