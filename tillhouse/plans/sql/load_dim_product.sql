SELECT product_id, product_name, category_name, price FROM merged_products
