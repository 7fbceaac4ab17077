-- An expression: the microseconds in order_time as HH:mm:ss.
CASE WHEN order_time BETWEEN 0 AND 86399999999 THEN
    printf('%02d:%02d:%02d',
           order_time // 3600000000, order_time // 60000000 % 60, order_time // 1000000 % 60)
END
