WITH effective AS (
    SELECT * FROM $newest_versions c ANTI JOIN daybook d ON d.voucher_key = c.voucher_key AND d.alter_id >= c.alter_id
)
SELECT 'daybook' AS origin, * FROM daybook ANTI JOIN effective USING (voucher_key)
UNION ALL
SELECT 'change', * EXCLUDE (fetched_at, deleted, versions) FROM effective WHERE NOT deleted
