WITH RECURSIVE mentions AS (
    SELECT crm, total_price,
           translate(trim(customer_name, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM (FROM transaction_log UNION ALL BY NAME FROM customer_catalog)
    WHERE crm != ''
), aliases AS (
    SELECT DISTINCT crm, name FROM mentions WHERE name != ''
), reached(crm, other) AS (
    SELECT DISTINCT crm, crm FROM mentions
    UNION
    SELECT reached.crm, b.crm
    FROM reached JOIN aliases AS a ON a.crm = other JOIN aliases AS b USING (name)
), accounts AS (
    SELECT crm, min(other) AS group_crm FROM reached GROUP BY ALL
), totals AS (
    SELECT group_crm, count(DISTINCT crm) AS group_size,
           coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS group_amount
    FROM accounts JOIN mentions USING (crm)
    GROUP BY ALL
)
SELECT * FROM accounts JOIN totals USING (group_crm)
