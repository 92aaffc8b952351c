WITH
counted AS (
    SELECT 'product' AS lookup, product_id AS id, count(*) AS facts FROM first_facts GROUP BY id
    UNION ALL
    SELECT 'customer', customer_id, count(*) FROM first_facts GROUP BY customer_id
),
chosen AS (
    FROM counted
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY lookup ORDER BY facts DESC, id)
        OR 1 = row_number() OVER (PARTITION BY lookup ORDER BY facts, id)
)
SELECT lookup, order_id, product_id, customer_id, order_date AS full_date,
    amount::DECIMAL(12, 2) AS total_amount, units::INT AS total_quantity
FROM (
    FROM merged_facts JOIN chosen ON id = if(lookup = 'product', product_id, customer_id)
    UNION ALL BY NAME
    SELECT *, 'date' AS lookup FROM merged_facts
    WHERE (SELECT max(order_date) FROM first_facts) - order_date BETWEEN 0 AND 29
)
