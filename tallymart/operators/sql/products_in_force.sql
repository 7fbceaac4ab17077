SELECT * EXCLUDE (entry_no)
FROM product_catalog
WHERE product_code IS NOT NULL
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY product_code)
