WITH debts AS (
    SELECT crm, invoice_number, order_date, balance,
           sum(balance) OVER (PARTITION BY crm ORDER BY order_date, invoice_number) AS owed
    FROM $exact_balances
    WHERE balance > 0
), credits AS (
    SELECT crm, payment_id, amount,
           sum(amount) OVER (PARTITION BY crm ORDER BY paid_at NULLS LAST, payment_id) AS funds
    FROM $matched_payments
    WHERE order_date IS NULL AND crm IS NOT NULL AND amount > 0
), parts AS (
    SELECT crm, payment_id, invoice_number, order_date,
           least(owed, funds) - greatest(owed - balance, funds - amount) AS part
    FROM debts JOIN credits USING (crm)
    UNION ALL BY NAME
    SELECT crm, payment_id, least(amount, funds - coalesce(total, 0)) AS part
    FROM credits LEFT JOIN (SELECT crm, sum(balance) AS total FROM debts GROUP BY crm) USING (crm)
    UNION ALL BY NAME
    SELECT crm, invoice_number, order_date, least(balance, owed - coalesce(total, 0)) AS part
    FROM debts LEFT JOIN (SELECT crm, sum(amount) AS total FROM credits GROUP BY crm) USING (crm)
)
SELECT crm, payment_id, invoice_number, order_date, part::DECIMAL(28, 2) AS amount
FROM parts
WHERE part > 0
