SELECT month, pan, list(section ORDER BY section) FILTER (in_books) AS books_only,
       list(section ORDER BY section) FILTER (NOT in_books) AS return_only,
       sum(calculated)::BIGINT AS calculated, sum(filed)::DECIMAL(28, 2) AS filed
FROM (
    SELECT month, pan, section, bool_or(in_books) AS in_books, sum(calculated) AS calculated, sum(filed) AS filed
    FROM $due_and_reported d
    WHERE pan IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT d.in_books) = 1
)
GROUP BY ALL
HAVING count(DISTINCT in_books) = 2
