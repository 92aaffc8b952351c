SELECT one.product_id AS product_id_1, two.product_id AS product_id_2,
    count(DISTINCT order_id) AS times_ordered_together
FROM order_feed one JOIN order_feed two USING (order_id)
WHERE product_id_1 < product_id_2
GROUP BY ALL
ORDER BY times_ordered_together DESC, product_id_1, product_id_2
LIMIT 20
