WITH assessed AS (SELECT *, 0 AS scope, 1 AS scale FROM $lines_with_sections)
SELECT * FROM $assessment
