SELECT upper(trim(party, $SPACE)) AS party, count(*) AS lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM daybook
WHERE trim(party, $SPACE) <> '' AND party <> 'Unassigned'
GROUP BY 1
QUALIFY lines >= 0.002 * total_lines
