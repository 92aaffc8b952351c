SELECT customer_name, count(*) AS customers, sum(spend)::DECIMAL(22, 2) AS combined_spend,
    first(customer_id ORDER BY spend DESC, customer_id) AS top_customer_id,
    max(spend)::DECIMAL(22, 2) AS top_spend
FROM (SELECT customer_id, sum(amount) AS spend FROM sales GROUP BY ALL)
JOIN first_customers USING (customer_id)
GROUP BY ALL
HAVING count(*) > 1
