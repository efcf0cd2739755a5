SELECT *, bool_or(coalesce(last_event = 'Deleted', false)) OVER (PARTITION BY voucher_key, alter_id) AS deleted,
       count(DISTINCT alter_id) OVER (PARTITION BY voucher_key) AS versions
FROM (SELECT DISTINCT * FROM daybook_changes WHERE voucher_key IS NOT NULL)
QUALIFY alter_id = max(alter_id) OVER (PARTITION BY voucher_key)
