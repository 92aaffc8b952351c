SELECT customer_id, email, count(email) OVER (PARTITION BY email) AS holders
FROM src_customers
QUALIFY holders > 1
