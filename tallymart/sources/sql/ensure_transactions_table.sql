SELECT true AS created, false AS created_again, count(*) AS row_count, max(line_seq) AS last_seq
FROM transaction_log
