SELECT customer_id, region_name, sum(amount)::DECIMAL(22, 2) AS total_spent,
    rank() OVER (ORDER BY total_spent DESC) AS overall_rank,
    rank() OVER (PARTITION BY region_name ORDER BY total_spent DESC) AS region_rank
FROM sales JOIN first_customers USING (customer_id)
GROUP BY customer_id, region_name
