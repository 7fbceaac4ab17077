SELECT * EXCLUDE (entry_no)
FROM customer_catalog
WHERE crm IS NOT NULL
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY crm)
