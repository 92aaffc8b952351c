SELECT order_id, product_id, CASE
        WHEN product_id NOT IN (SELECT product_id FROM src_products) THEN 'unknown_product'
        WHEN order_id NOT IN (SELECT order_id FROM src_orders) THEN 'unknown_order'
        ELSE 'undated_order'
    END AS reason,
    count(*) AS source_rows, sum(quantity)::BIGINT AS units,
    (units * any_value(price))::DECIMAL(22, 2) AS amount
FROM src_order_items
ANTI JOIN first_facts USING (order_id, product_id)
LEFT JOIN src_products USING (product_id)
GROUP BY order_id, product_id
