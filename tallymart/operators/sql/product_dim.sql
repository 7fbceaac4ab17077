SELECT product_code, product_name, weight FROM $log_star WHERE table_name = 'products'
