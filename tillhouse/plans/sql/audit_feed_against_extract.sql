WITH fed AS (
    SELECT DISTINCT ON (order_id, product_id) * FROM order_feed
    ORDER BY event_time DESC, event_id DESC
),
lines AS (SELECT order_id, product_id, sum(quantity) AS quantity FROM next_order_items GROUP BY ALL)
SELECT order_id, product_id, CASE
        WHEN next_orders.order_id IS NULL THEN 'order_missing'
        WHEN lines.order_id IS NULL THEN 'line_missing'
        ELSE concat_ws(
            ',',
            if(fed.customer_id IS DISTINCT FROM next_orders.customer_id, 'customer_id', NULL),
            if(fed.order_date IS DISTINCT FROM next_orders.order_date, 'order_date', NULL),
            if(fed.quantity IS DISTINCT FROM lines.quantity, 'quantity', NULL)
        )
    END AS finding
FROM fed LEFT JOIN next_orders USING (order_id) LEFT JOIN lines USING (order_id, product_id)
WHERE finding != ''
