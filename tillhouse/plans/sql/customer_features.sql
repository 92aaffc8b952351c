WITH described AS (
    SELECT *, max(order_date) OVER () - order_date AS age,
        count(*) OVER (PARTITION BY customer_id, category_name) AS category_facts
    FROM sales JOIN first_products USING (product_id)
)
SELECT customer_id, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_spent,
    min(age)::INT AS recency_days, max(age)::INT AS tenure_days,
    first(category_name ORDER BY category_facts DESC, category_name) AS top_category
FROM src_customers LEFT JOIN described USING (customer_id)
GROUP BY ALL
