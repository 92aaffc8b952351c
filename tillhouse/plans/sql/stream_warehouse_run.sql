WITH
final_products AS (
    SELECT product_id, name, price
    FROM (FROM product_feed UNION ALL BY NAME FROM src_products)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY event_time DESC NULLS LAST, event_id DESC
    )
),
streamed AS (
    SELECT order_id, product_id, order_date,
        quantity::DECIMAL(20, 0) * price AS amount, quantity AS units
    FROM order_feed JOIN final_products USING (product_id)
    WHERE order_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY event_time DESC, event_id DESC
    )
)
SELECT order_date AS full_date, category_name, count(*) AS facts,
    sum(amount)::DECIMAL(22, 2) AS revenue, sum(units)::BIGINT AS units_sold
FROM (
    FROM streamed UNION ALL BY NAME FROM first_facts ANTI JOIN streamed USING (order_id, product_id)
)
JOIN final_products product USING (product_id)
JOIN name_categories category ON product.name IS NOT DISTINCT FROM category.name
GROUP BY ALL
