WITH
accepted_customers AS (
    FROM src_customers
    QUALIFY coalesce(length(name), 0) <= 100
        AND (email IS NULL OR length(email) <= 150 AND count(*) OVER (PARTITION BY email) = 1)
),
judged AS (
    SELECT order_id, product_id, order_date, quantity, price,
        CASE
            WHEN orders.order_id IS NULL OR products.product_id IS NULL OR length(name) > 200
                OR customer_id IS NOT NULL
                AND customer_id NOT IN (SELECT customer_id FROM accepted_customers) THEN 'rejected'
            WHEN order_date IS NULL THEN 'undated'
            ELSE 'loaded'
        END AS outcome
    FROM src_order_items
    LEFT JOIN src_orders orders USING (order_id)
    LEFT JOIN src_products products USING (product_id)
)
SELECT date_trunc('month', order_date)::DATE AS month, outcome,
    count(DISTINCT (order_id, product_id)) AS lines, count(DISTINCT order_id) AS orders,
    sum(quantity)::BIGINT AS units,
    sum(quantity::DECIMAL(20, 0) * price)::DECIMAL(31, 2) AS revenue
FROM judged
GROUP BY ALL
