SELECT line_seq, order_date,
       day(order_date)::INTEGER AS day, week(order_date)::INTEGER AS week,
       month(order_date)::INTEGER AS month, year(order_date)::INTEGER AS year
FROM transaction_log
