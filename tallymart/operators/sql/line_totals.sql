SELECT line_seq, quantity, price, weight,
       try_cast(quantity * price::DECIMAL(28, 2) AS DECIMAL(18, 2)) AS total_price,
       try_cast(quantity * weight::DECIMAL(28, 3) AS DECIMAL(18, 3)) AS total_weight
FROM transaction_log
