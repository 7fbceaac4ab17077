SELECT product_code, product_name, weight FROM $stream_star_schema WHERE table_name = 'products'
