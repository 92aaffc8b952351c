WITH judged_customers AS (
    SELECT customer_id, CASE
        WHEN length(name) > 100 OR length(email) > 150 THEN 'too_long'
        WHEN count(email) OVER (PARTITION BY email) > 1 THEN 'repeated_email'
    END AS reason
    FROM src_customers
),
judged_products AS (
    SELECT product_id, if(length(name) > 200, 'too_long', NULL) AS reason FROM src_products
),
judged_orders AS (
    SELECT order_id, CASE
        WHEN customer_id IS NULL THEN NULL
        WHEN customer_id NOT IN (SELECT customer_id FROM judged_customers WHERE reason IS NULL)
            THEN 'no_customer'
    END AS reason
    FROM src_orders
),
judged (entity, id, product_id, reason, source_rows) AS (
    SELECT 'order_items', order_id, product_id, CASE
        WHEN order_id NOT IN (SELECT order_id FROM judged_orders WHERE reason IS NULL)
            THEN 'no_order'
        WHEN product_id NOT IN (SELECT product_id FROM judged_products WHERE reason IS NULL)
            THEN 'no_product'
    END, count(*)
    FROM src_order_items GROUP BY order_id, product_id
    UNION ALL SELECT 'orders', order_id, NULL, reason, 1 FROM judged_orders
    UNION ALL SELECT 'products', product_id, NULL, reason, 1 FROM judged_products
    UNION ALL SELECT 'customers', customer_id, NULL, reason, 1 FROM judged_customers
)
SELECT * FROM judged WHERE reason IS NOT NULL
