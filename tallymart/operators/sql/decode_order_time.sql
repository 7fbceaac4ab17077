SELECT line_seq, order_time AS micros, $clock_text AS order_time FROM transaction_log
