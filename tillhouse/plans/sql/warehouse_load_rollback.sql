WITH verdict AS (
    SELECT EXISTS (SELECT 1 FROM next_order_items GROUP BY order_id, product_id HAVING count(*) > 1)
        OR EXISTS (
            SELECT 1 FROM next_facts
            WHERE abs(amount) >= 10000000000 OR units NOT BETWEEN -2147483648 AND 2147483647
        ) AS is_rejected
),
published AS (SELECT 1 AS load_no UNION ALL SELECT 2 FROM verdict WHERE NOT is_rejected),
described (table_name, row_count, total) AS (
    SELECT 'fact_sales', count(*), sum(amount) FROM (
        SELECT amount FROM all_facts JOIN published USING (load_no)
        QUALIFY load_no = max(load_no) OVER (PARTITION BY order_id, product_id)
    )
    UNION ALL
    SELECT 'dim_product', count(*), sum(price) FROM (
        SELECT price FROM all_products JOIN published USING (load_no)
        QUALIFY load_no = max(load_no) OVER (PARTITION BY product_id)
    )
    UNION ALL
    SELECT 'dim_customer', count(DISTINCT customer_id), NULL
    FROM all_customers JOIN published USING (load_no)
    UNION ALL
    SELECT 'dim_date', count(DISTINCT order_date), NULL
    FROM all_orders JOIN published USING (load_no)
)
SELECT table_name, (SELECT if(is_rejected, 'rejected', 'committed') FROM verdict) AS outcome,
    row_count, total::DECIMAL(22, 2) AS total
FROM described
