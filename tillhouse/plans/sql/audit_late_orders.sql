SELECT order_id, order_date, max(order_date) OVER (ORDER BY order_id) AS entered_after,
    (entered_after - order_date)::INT AS days_late
FROM src_orders
QUALIFY days_late >= 7
