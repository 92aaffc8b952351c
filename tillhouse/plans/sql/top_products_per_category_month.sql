SELECT month, category_name, (row_number() OVER best_first)::INT AS place,
    product_id, product_name, sum(amount)::DECIMAL(22, 2) AS revenue,
    sum(units)::BIGINT AS units_sold
FROM sales JOIN first_products USING (product_id)
GROUP BY month, category_name, product_id, product_name
WINDOW best_first AS (PARTITION BY month, category_name ORDER BY sum(amount) DESC, product_id)
QUALIFY place <= 3
