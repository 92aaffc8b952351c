WITH cells (load_no, table_name, column_name, value, place) AS (
    SELECT load_no, 'products', 'price', price::TEXT, price::DECIMAL(38, 2) FROM all_products
    UNION ALL SELECT load_no, 'products', 'product_id', product_id, product_id FROM all_products
    UNION ALL SELECT load_no, 'products', 'name', length(name), length(name) FROM all_products
    UNION ALL SELECT load_no, 'customers', 'customer_id', customer_id, customer_id
        FROM all_customers
    UNION ALL SELECT load_no, 'customers', 'name', length(name), length(name) FROM all_customers
    UNION ALL SELECT load_no, 'customers', 'email', length(email), length(email) FROM all_customers
    UNION ALL SELECT load_no, 'orders', 'order_id', order_id, order_id FROM all_orders
    UNION ALL SELECT load_no, 'orders', 'customer_id', customer_id, customer_id FROM all_orders
    UNION ALL SELECT load_no, 'orders', 'order_date', order_date, order_date - DATE '1970-01-01'
        FROM all_orders
    UNION ALL SELECT load_no, 'order_items', 'order_id', order_id, order_id FROM all_items
    UNION ALL SELECT load_no, 'order_items', 'product_id', product_id, product_id FROM all_items
    UNION ALL SELECT load_no, 'order_items', 'quantity', quantity, quantity FROM all_items
),
declared AS (
    SELECT unnest([1, 2]) AS load_no, table_name[5:] AS table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('src_customers', 'src_products', 'src_orders', 'src_order_items')
)
SELECT load_no, table_name, column_name, count(cells.load_no) AS row_count,
    row_count - count(value) AS nulls, arg_min(value, place) AS lowest,
    arg_max(value, place) AS highest
FROM declared LEFT JOIN cells USING (load_no, table_name, column_name)
GROUP BY load_no, table_name, column_name
