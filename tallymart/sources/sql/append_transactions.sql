SELECT * EXCLUDE (line_seq) FROM transaction_log
