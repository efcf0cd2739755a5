SELECT *, (row_number() OVER (ORDER BY first_seq) + 9) // 10 AS batch_no FROM $stream_new_ledgers
