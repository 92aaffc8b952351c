WITH totals AS (
    SELECT order_id, product_id, sum(quantity)::BIGINT AS units, units * any_value(price) AS amount
    FROM src_order_items LEFT JOIN src_products USING (product_id)
    GROUP BY order_id, product_id
),
measures (rule, id, product_id, measured, is_out) AS (
    SELECT 'total_amount', order_id, product_id, amount, abs(amount) >= 10000000000 FROM totals
    UNION ALL
    SELECT 'total_quantity', order_id, product_id, units,
        units NOT BETWEEN -2147483648 AND 2147483647
    FROM totals
    UNION ALL
    SELECT 'customer_name', customer_id, NULL, length(name), length(name) > 100 FROM src_customers
    UNION ALL
    SELECT 'customer_email', customer_id, NULL, length(email), length(email) > 150
    FROM src_customers
    UNION ALL
    SELECT 'product_name', product_id, NULL, length(name), length(name) > 200 FROM src_products
)
SELECT rule, id, product_id, measured::DECIMAL(31, 2) AS measured FROM measures WHERE is_out
