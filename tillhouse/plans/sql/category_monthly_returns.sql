SELECT category_name, date_trunc('month', order_date)::DATE AS month,
    sum(if(quantity > 0, quantity, 0))::BIGINT AS units_sold,
    -sum(if(quantity < 0, quantity, 0))::BIGINT AS units_returned,
    coalesce(-sum(quantity::BIGINT * price) FILTER (quantity < 0), 0)::DECIMAL(22, 2) AS refunded,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM src_order_items JOIN src_orders USING (order_id) JOIN first_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY category_name, month
