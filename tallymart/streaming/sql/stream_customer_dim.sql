WITH streamed AS (
    SELECT crm, customer_name, credit_limit, location FROM $sink_keyed_rows
)
SELECT * FROM streamed
UNION ALL BY NAME
SELECT * FROM staged_customers ANTI JOIN streamed USING (crm)
