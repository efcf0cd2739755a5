SELECT updated_date, date_trunc('quarter', voucher_date)::DATE AS quarter, count(DISTINCT (voucher_key, alter_id)) AS versions,
       count(DISTINCT (voucher_key, alter_id)) FILTER (last_event = 'Deleted') AS deletions,
       count(DISTINCT (voucher_key, alter_id)) FILTER (make_timestamp(epoch_us(fetched_at))::DATE > updated_date + 1) AS late_versions
FROM daybook_changes
WHERE voucher_key IS NOT NULL AND alter_id IS NOT NULL AND date_trunc('quarter', updated_date) > voucher_date
GROUP BY ALL
