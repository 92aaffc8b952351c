WITH sent (load_no, table_name, row_key, content) AS (
    SELECT load_no, 'dim_customer', [customer_id], to_json((name, email)) FROM all_customers
    UNION SELECT load_no, 'dim_product', [product_id], to_json((name, price)) FROM all_products
    UNION SELECT load_no, 'dim_date', [order_date - DATE '1970-01-01'], 'null'
        FROM all_orders WHERE order_date IS NOT NULL
    UNION SELECT 1, 'dim_region', [remainder], 'null' FROM region_rules
    UNION SELECT 1, 'dim_category', [precedence], 'null' FROM category_rules
    UNION SELECT load_no, 'fact_sales', [order_id, product_id],
        to_json((customer_id, order_date, amount::VARCHAR, units)) FROM all_facts
),
compared AS (
    SELECT *, lag(content) OVER (PARTITION BY table_name, row_key ORDER BY load_no) AS stored
    FROM sent
),
entries AS (
    SELECT unnest([1, 2, 3]) AS load_no, table_name
    FROM unnest(
        ['dim_region', 'dim_category', 'dim_date', 'dim_customer', 'dim_product', 'fact_sales']
    ) AS warehouse (table_name)
)
SELECT load_no, table_name,
    count(row_key) FILTER (stored IS NULL) AS inserted,
    count(*) FILTER (stored::VARCHAR != content::VARCHAR) AS updated,
    (sum(inserted) OVER (PARTITION BY table_name ORDER BY load_no))::BIGINT AS total_rows
FROM entries LEFT JOIN compared USING (load_no, table_name)
GROUP BY load_no, table_name
