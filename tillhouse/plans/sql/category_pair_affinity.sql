WITH held AS (
    SELECT order_id, category_name, count(*) OVER (PARTITION BY category_name) AS baskets
    FROM sales JOIN first_products USING (product_id)
    GROUP BY order_id, category_name
)
SELECT one.category_name AS category_1, two.category_name AS category_2, count(*) AS together,
    together * (SELECT count(DISTINCT order_id) FROM sales) / one.baskets / two.baskets AS lift
FROM held one JOIN held two USING (order_id)
WHERE category_1 < category_2
GROUP BY category_1, category_2, one.baskets, two.baskets
