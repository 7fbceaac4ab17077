SELECT order_date, order_time, day, week, month, year
FROM $stream_star_schema
WHERE table_name = 'time'
