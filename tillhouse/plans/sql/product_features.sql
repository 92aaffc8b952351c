WITH described AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) = 1 AS is_solo,
        count(*) OVER (PARTITION BY product_id, customer_id) > 1 AS is_repeat,
        max(order_date) OVER () - order_date < 90 AS is_recent
    FROM sales
)
SELECT product_id, count(order_id) AS orders, count(*) FILTER (is_solo) AS solo_orders,
    count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (is_repeat) AS repeat_buyers,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
    coalesce(sum(units), 0)::BIGINT AS units_sold,
    sum(if(is_recent, units, 0))::BIGINT AS units_90d,
    min(order_date) AS first_sold, max(order_date) AS last_sold
FROM src_products LEFT JOIN described USING (product_id)
GROUP BY ALL
