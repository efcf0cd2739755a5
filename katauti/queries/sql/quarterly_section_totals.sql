SELECT *, (calculated - filed)::DECIMAL(28, 2) AS difference
FROM (
    SELECT ['detail', 'quarter', 'section', 'total'][grouping(quarter, section) + 1] AS level, quarter, section,
           coalesce(sum(calculated), 0)::BIGINT AS calculated, coalesce(sum(filed), 0)::DECIMAL(28, 2) AS filed
    FROM (SELECT *, date_trunc('quarter', month)::DATE AS quarter FROM $due_and_reported)
    GROUP BY CUBE (quarter, section)
)
