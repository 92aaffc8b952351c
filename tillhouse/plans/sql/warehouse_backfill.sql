SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
    count(DISTINCT order_date) AS dates, count(order_id) AS facts,
    count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(22, 2) AS revenue
FROM (SELECT DISTINCT order_date FROM src_orders WHERE order_date IS NOT NULL)
LEFT JOIN first_facts USING (order_date)
GROUP BY ALL
