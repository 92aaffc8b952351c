SELECT product_id, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
    row_number() OVER best_first AS place,
    (sum(revenue) OVER best_first)::DECIMAL(22, 2) AS cumulative_revenue,
    cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM src_products LEFT JOIN sales USING (product_id)
GROUP BY product_id
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
