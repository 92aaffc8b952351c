SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
    sum(quantity * price)::DECIMAL(22, 2) AS monthly_sales, sum(quantity)::BIGINT AS monthly_items
FROM csv_items JOIN csv_products USING (product_id) JOIN csv_orders USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
ORDER BY ALL
