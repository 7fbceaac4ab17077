SELECT min(line_seq) AS line_seq, * EXCLUDE (line_seq), count(*) AS copy_count
FROM transaction_log
GROUP BY ALL
