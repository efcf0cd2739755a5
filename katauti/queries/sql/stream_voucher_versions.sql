SELECT voucher_key, alter_id, versions, deleted, count(*) FILTER (NOT deleted) AS lines,
       coalesce(sum(-amount) FILTER (amount < 0 AND NOT deleted), 0)::DECIMAL(28, 2) AS debited
FROM $newest_versions
GROUP BY ALL
