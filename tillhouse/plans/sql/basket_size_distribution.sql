WITH baskets AS (
    SELECT count(product_id)::INT AS basket_size, sum(units) AS units, sum(amount) AS amount
    FROM src_orders LEFT JOIN sales USING (order_id)
    WHERE src_orders.order_date IS NOT NULL
    GROUP BY order_id
)
SELECT basket_size, count(*) AS orders, coalesce(sum(units), 0)::BIGINT AS units_sold,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
    count(*) / (SELECT count(*) FROM baskets) AS order_share
FROM baskets
GROUP BY basket_size
