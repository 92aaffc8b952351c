-- Growth is worked out in whole cents, since dividing decimals would give a double.
WITH months AS (
    SELECT category_name, month, sum(amount)::DECIMAL(22, 2) AS revenue,
        (revenue * 100)::HUGEINT AS cents
    FROM sales JOIN first_products USING (product_id)
    GROUP BY category_name, month
),
growth AS (
    SELECT category_name, now.month, now.revenue, datediff('month', was.month, now.month) AS back,
        ((now.cents - was.cents) * 100000 // nullif(was.cents, 0))::DECIMAL(34, 0) * 0.001 AS pct
    FROM months now JOIN months was USING (category_name)
)
SELECT category_name, month, revenue,
    (max(pct) FILTER (back = 1))::DECIMAL(28, 2) AS mom_pct,
    (max(pct) FILTER (back = 12))::DECIMAL(28, 2) AS yoy_pct
FROM growth
GROUP BY ALL
