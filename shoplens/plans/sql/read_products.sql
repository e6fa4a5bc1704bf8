SELECT product_id, product_name, extend_info FROM product_info
