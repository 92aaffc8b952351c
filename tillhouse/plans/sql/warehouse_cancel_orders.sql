SELECT order_id, product_id, customer_id, order_date AS full_date,
    amount::DECIMAL(12, 2) AS total_amount, units::INT AS total_quantity,
    CASE
        WHEN order_id IN (SELECT order_id FROM cancelled_orders) THEN 'cancelled'
        WHEN order_id IN (SELECT order_id FROM next_orders) AND NOT EXISTS (
            FROM next_order_items line
            WHERE line.order_id = fact.order_id AND line.product_id = fact.product_id
        ) THEN 'line_removed'
        ELSE 'kept'
    END AS status,
    (SELECT min(cancelled_on) FROM cancelled_orders WHERE order_id = fact.order_id) AS cancelled_on
FROM merged_facts fact
