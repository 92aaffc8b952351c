WITH missing AS (
    SELECT day, day - (row_number() OVER (ORDER BY day))::INT AS run
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        FROM src_orders
        EXCEPT SELECT order_date FROM src_orders
    ) AS days (day)
)
SELECT min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM missing
GROUP BY run
