WITH marked AS (
    SELECT *,
        customer_id IS NOT NULL AND month = min(month) OVER (PARTITION BY customer_id) AS is_new
    FROM sales
)
SELECT month, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (is_new) AS new_buyers,
    sum(amount)::DECIMAL(22, 2) AS revenue,
    sum(if(is_new, amount, 0))::DECIMAL(22, 2) AS new_buyer_revenue,
    sum(amount)::DOUBLE / count(DISTINCT order_id) AS avg_order_value,
    sum(units)::DOUBLE / count(DISTINCT order_id) AS avg_units_per_order
FROM marked
GROUP BY month
