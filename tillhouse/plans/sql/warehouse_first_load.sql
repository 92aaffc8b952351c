SELECT order_id, product_id, customer_id, order_date AS full_date,
    dayofweek(order_date)::INT AS weekday, customer_name, region_name, product_name, category_name,
    amount::DECIMAL(12, 2) AS total_amount, units::INT AS total_quantity
FROM first_facts
JOIN first_products USING (product_id)
LEFT JOIN first_customers USING (customer_id)
