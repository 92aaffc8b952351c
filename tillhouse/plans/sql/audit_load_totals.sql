WITH stored AS (
    SELECT 1 AS load_no, count(*) AS fact_rows, sum(amount) AS total FROM first_facts
    UNION ALL SELECT 2, count(*), sum(amount) FROM merged_facts
),
staged AS (
    SELECT load_no, sum(quantity::DECIMAL(20, 0) * price) AS total
    FROM all_items JOIN all_products USING (load_no, product_id)
    GROUP BY ALL
)
SELECT load_no, fact_rows, stored.total::DECIMAL(31, 2) AS fact_total,
    staged.total::DECIMAL(31, 2) AS staging_total,
    (stored.total - staged.total)::DECIMAL(31, 2) AS difference,
    (SELECT min(order_date) FROM all_orders o WHERE o.load_no <= stored.load_no) AS min_date,
    (SELECT max(order_date) FROM all_orders o WHERE o.load_no <= stored.load_no) AS max_date
FROM stored LEFT JOIN staged USING (load_no)
