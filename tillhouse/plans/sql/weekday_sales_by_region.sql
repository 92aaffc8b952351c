SELECT coalesce(chosen_region, region_name) AS region_name, dayofweek(order_date)::INT AS weekday,
    count(DISTINCT order_date) AS sales_days, count(DISTINCT order_id) AS orders,
    sum(amount)::DECIMAL(22, 2) AS revenue,
    sum(amount)::DOUBLE / count(DISTINCT order_date) AS revenue_per_day
FROM sales JOIN first_customers USING (customer_id) LEFT JOIN valid_overrides USING (customer_id)
GROUP BY ALL
