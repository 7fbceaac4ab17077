WITH lines AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY crm))::DATE AS cohort_month
    FROM transaction_log
    WHERE crm IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT crm) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT crm) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_amount
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
