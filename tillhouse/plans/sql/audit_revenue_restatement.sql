WITH valued AS (
    SELECT load_no, order_id, product_id, order_date, coalesce(units, 0) AS units,
        coalesce(price, 0) AS price, coalesce(amount, 0) AS amount
    FROM all_facts JOIN all_products USING (load_no, product_id)
),
replaced AS (
    SELECT was, now FROM valued was JOIN valued now USING (order_id, product_id)
    WHERE was.load_no = 1 AND now.load_no = 2
),
bookings (order_date, figure, amount) AS (
    SELECT order_date, 'before', amount FROM first_facts
    UNION ALL SELECT order_date, 'after', amount FROM merged_facts
    UNION ALL SELECT order_date, 'added', amount
        FROM next_facts ANTI JOIN first_facts USING (order_id, product_id)
    UNION ALL SELECT now.order_date, 'price', now.units * (now.price - was.price) FROM replaced
    UNION ALL SELECT now.order_date, 'quantity', (now.units - was.units) * was.price FROM replaced
    UNION ALL SELECT now.order_date, 'date', was.amount FROM replaced
    UNION ALL SELECT was.order_date, 'date', -was.amount FROM replaced
)
SELECT date_trunc('month', order_date)::DATE AS month,
    coalesce(sum(amount) FILTER (figure = 'before'), 0)::DECIMAL(22, 2) AS revenue_before,
    coalesce(sum(amount) FILTER (figure = 'added'), 0)::DECIMAL(22, 2) AS added,
    coalesce(sum(amount) FILTER (figure = 'price'), 0)::DECIMAL(22, 2) AS price_effect,
    coalesce(sum(amount) FILTER (figure = 'quantity'), 0)::DECIMAL(22, 2) AS quantity_effect,
    coalesce(sum(amount) FILTER (figure = 'date'), 0)::DECIMAL(22, 2) AS date_effect,
    coalesce(sum(amount) FILTER (figure = 'after'), 0)::DECIMAL(22, 2) AS revenue_after
FROM bookings
GROUP BY ALL
