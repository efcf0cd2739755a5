WITH calls AS (
    SELECT DISTINCT batch_id, asked,
           CASE WHEN json_valid(trim(reply, $SPACE)) AND trim(reply, $SPACE) LIKE '{%' THEN trim(reply, $SPACE) END AS reply
    FROM classifier_replies
), names AS (
    SELECT batch_id, unnest(asked) AS name, reply IS NULL AS failed, NULL AS place, NULL AS section FROM calls
    UNION ALL
    SELECT batch_id, m.key, NULL, m.id,
           CASE WHEN m.type IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND trim(m.value ->> '$', $SPACE) <> '' THEN m.value ->> '$' ELSE 'NA' END
    FROM calls, json_each(reply) m
)
SELECT batch_id,
       trim(regexp_replace(regexp_replace(lower(name), '[^a-z0-9' || $SPACE || ']', '', 'g'), '[^a-z0-9]+', ' ', 'g')) AS ledger_key,
       CASE WHEN bool_or(failed) THEN 'failed' WHEN count(place) > 0 THEN 'answered' ELSE 'unanswered' END AS status,
       arg_max(section, place) AS section
FROM names
WHERE name IS NOT NULL
GROUP BY 1, 2
HAVING count(failed) > 0
