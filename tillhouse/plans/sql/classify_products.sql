SELECT product_id, category_name, rules_matched::INT AS rules_matched FROM first_products
