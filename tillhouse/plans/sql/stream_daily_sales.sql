SELECT order_date AS full_date, sum(amount)::DECIMAL(22, 2) AS daily_sales,
    sum(units)::BIGINT AS daily_items_sold
FROM feed_facts
GROUP BY ALL
