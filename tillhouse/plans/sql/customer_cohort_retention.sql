WITH cohorts AS (
    SELECT customer_id, min(month) AS cohort_month,
        count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, sum(amount)::DECIMAL(22, 2) AS revenue,
    active_customers / cohort_size AS retention
FROM sales JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
