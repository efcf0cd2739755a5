WITH assessed AS (
    SELECT *, scope * 0.01 AS scale FROM (SELECT *, unnest([50, 100, 200]) AS scope FROM $lines_with_sections)
)
SELECT scope AS limit_percent, section, count(DISTINCT vendor) FILTER (applicable = 'Yes') AS vendors,
       count(*) FILTER (applicable = 'Yes') AS lines,
       coalesce(sum(amount) FILTER (applicable = 'Yes'), 0)::DECIMAL(28, 2) AS amount, sum(tax)::BIGINT AS tax
FROM $assessment
GROUP BY ALL
