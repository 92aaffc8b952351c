SELECT order_id, product_id, customer_id, order_date AS full_date, customer_name, product_name,
    price, amount::DECIMAL(12, 2) AS total_amount, units::INT AS total_quantity
FROM merged_facts
JOIN merged_products USING (product_id)
LEFT JOIN merged_customers USING (customer_id)
