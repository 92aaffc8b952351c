WITH
held AS (
    SELECT load_no AS held_by, order_id, product_id, sum(quantity)::BIGINT AS units
    FROM all_items ANTI JOIN all_facts USING (load_no, order_id, product_id)
    GROUP BY ALL
),
latest_orders AS (FROM all_orders QUALIFY load_no = max(load_no) OVER (PARTITION BY order_id))
SELECT order_id, product_id, held_by,
    CASE
        WHEN merged_products.product_id IS NULL THEN 'unknown_product'
        WHEN latest_orders.order_id IS NULL THEN 'unknown_order'
        WHEN order_date IS NULL THEN 'undated_order'
        ELSE 'recovered'
    END AS status,
    customer_id, order_date AS full_date, units,
    (units::DECIMAL(20, 0) * price)::DECIMAL(22, 2) AS amount
FROM held
LEFT JOIN merged_products USING (product_id)
LEFT JOIN latest_orders USING (order_id)
WHERE held_by = 2 OR order_id NOT IN (SELECT order_id FROM next_orders) AND NOT EXISTS (
    FROM next_order_items line
    WHERE line.order_id = held.order_id AND line.product_id = held.product_id
)
