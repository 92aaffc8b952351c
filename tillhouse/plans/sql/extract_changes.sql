WITH cells (entity, id, load_no, place, column_name, text) AS (
    SELECT 'customers', customer_id, load_no, 1, 'name', name FROM all_customers
    UNION ALL SELECT 'customers', customer_id, load_no, 2, 'email', email FROM all_customers
    UNION ALL SELECT 'products', product_id, load_no, 1, 'name', name FROM all_products
    UNION ALL SELECT 'products', product_id, load_no, 2, 'price', price::TEXT FROM all_products
    UNION ALL SELECT 'orders', order_id, load_no, 1, 'customer_id', customer_id::TEXT
        FROM all_orders
    UNION ALL SELECT 'orders', order_id, load_no, 2, 'order_date', order_date::TEXT FROM all_orders
),
compared AS (
    SELECT entity, id, place, column_name, CASE
        WHEN min(load_no) = 2 THEN 'added'
        WHEN max(load_no) = 1 AND entity != 'orders' THEN 'missing'
        WHEN count(DISTINCT [text]) = 2 THEN 'changed'
    END AS change_type
    FROM cells GROUP BY entity, id, place, column_name
)
SELECT entity, id, change_type,
    string_agg(column_name, ',' ORDER BY place) FILTER (change_type = 'changed') AS changed_columns
FROM compared
WHERE change_type IS NOT NULL
GROUP BY ALL
