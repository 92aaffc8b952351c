SELECT ids[1] AS customer_id, name, email
FROM csv_records
WHERE entity = 'customers' AND reason IS NULL
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND count(email) OVER (PARTITION BY email) <= 1
