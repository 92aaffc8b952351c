SELECT order_id, product_id, CASE
        WHEN line_stays IS NULL THEN 'line_removed'
        WHEN product_id NOT IN (SELECT product_id FROM next_products) THEN 'product_removed'
        ELSE 'order_undated'
    END AS reason,
    order_date AS full_date, amount, units
FROM first_facts
SEMI JOIN next_orders USING (order_id)
ANTI JOIN next_facts USING (order_id, product_id)
LEFT JOIN (SELECT DISTINCT order_id, product_id, true AS line_stays FROM next_order_items)
    USING (order_id, product_id)
