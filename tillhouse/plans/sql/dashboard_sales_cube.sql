SELECT year(order_date)::INT AS year, region_name, category_name,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
    sum(amount)::DECIMAL(22, 2) AS revenue, sum(units)::BIGINT AS units_sold
FROM sales JOIN first_products USING (product_id) JOIN first_customers USING (customer_id)
GROUP BY CUBE (year, region_name, category_name)
HAVING count(*) > 0
