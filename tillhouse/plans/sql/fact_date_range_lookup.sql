SELECT * RENAME (order_date AS full_date)
FROM first_facts
WHERE order_date > (SELECT max(order_date) - 30 FROM first_facts)
