SELECT table_name, customer_id, product_id, order_id, name, email, price, order_date, quantity
FROM (
    SELECT 'stg_customers' AS table_name, * FROM next_customers
    UNION ALL BY NAME
    SELECT 'stg_products' AS table_name, * FROM next_products
    UNION ALL BY NAME
    SELECT 'stg_orders' AS table_name, * FROM next_orders
    UNION ALL BY NAME
    SELECT 'stg_order_items' AS table_name, order_id, product_id, sum(quantity)::INT AS quantity
    FROM next_order_items GROUP BY order_id, product_id
)
