SELECT seq, section,
       coalesce(try_cast(rate AS DECIMAL(7, 4)), 0)::DECIMAL(7, 4) AS rate,
       coalesce(try_cast(rate_individual AS DECIMAL(7, 4)), 0)::DECIMAL(7, 4) AS rate_individual,
       coalesce(try_cast(limit1 AS DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS limit1,
       try_cast(limit2 AS DECIMAL(18, 2)) AS limit2
FROM (
    SELECT seq, trim(section, $SPACE) AS section,
           regexp_extract(trim(COLUMNS('rate|limit'), $SPACE), '\A[+-]?[0-9]+(\.[0-9]+)?\z')
    FROM section_rates
)
WHERE section <> ''
