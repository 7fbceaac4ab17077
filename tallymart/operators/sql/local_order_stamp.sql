SELECT * EXCLUDE (local_at), local_at::DATE AS order_date,
       epoch_us(local_at) - epoch_us(local_at::DATE) AS order_time
FROM (SELECT *, ordered_at + INTERVAL 3 HOUR AS local_at FROM order_lines)
