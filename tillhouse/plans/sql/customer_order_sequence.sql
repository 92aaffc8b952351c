WITH valued AS (
    SELECT order_id, customer_id, order_date, sum(amount)::DECIMAL(22, 2) AS order_value
    FROM sales WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER earlier AS order_no,
    (order_date - lag(order_date) OVER earlier)::INT AS days_since_previous,
    coalesce(sum(order_value) OVER earlier, 0)::DECIMAL(22, 2) AS prior_spend,
    coalesce(sum(order_value) OVER recent, 0)::DECIMAL(22, 2) AS spend_prior_90d
FROM valued
WINDOW
    earlier AS (
        PARTITION BY customer_id ORDER BY order_date, order_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    recent AS (
        PARTITION BY customer_id ORDER BY order_date
        RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
