SELECT location, invoice_number, crm,
       coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS total_amount,
       count(*) OVER (PARTITION BY location) AS stratum_size
FROM $numbered_log
WHERE COLUMNS(['invoice_number', 'crm', 'location']) IS NOT NULL
GROUP BY location, invoice_number, crm
QUALIFY row_number() OVER (PARTITION BY location ORDER BY sha256(invoice_number || '|' || crm))
    <= ceil(stratum_size / 50)
