SELECT full_date, revenue,
    (sum(revenue) OVER (ORDER BY full_date RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(22, 2)
        AS revenue_7d,
    (sum(revenue) OVER (ORDER BY full_date RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(22, 2)
        AS revenue_28d,
    (sum(revenue) OVER (PARTITION BY year(full_date) ORDER BY full_date))::DECIMAL(22, 2)
        AS revenue_ytd
FROM calendar_revenue
