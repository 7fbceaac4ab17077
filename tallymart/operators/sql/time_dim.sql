SELECT order_date, order_time, day, week, month, year
FROM $log_star
WHERE table_name = 'time'
