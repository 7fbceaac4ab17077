SELECT invoice_number, crm, order_date, total_amount::DOUBLE AS total_amount,
       payment_received::DOUBLE AS payment_received, balance::DOUBLE AS balance,
       (DATE '2025-01-31' - order_date)::INTEGER AS age_days,
       CASE
           WHEN balance = 0 THEN 'settled'
           WHEN balance < 0 THEN 'credit'
           WHEN age_days <= 30 THEN '0-30'
           WHEN age_days <= 60 THEN '31-60'
           WHEN age_days <= 90 THEN '61-90'
           ELSE 'over 90'
       END AS age_bucket
FROM $exact_balances
