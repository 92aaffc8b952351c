SELECT date_trunc('hour', event_time) AS hour_start, category_name,
    count(DISTINCT event_id) AS events, count(DISTINCT order_id) AS orders
FROM order_feed JOIN classified_products USING (product_id)
WHERE load_no = 2
GROUP BY ALL
