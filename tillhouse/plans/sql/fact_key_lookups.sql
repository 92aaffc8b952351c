WITH keyed AS (
    SELECT 'product' AS lookup, product_id AS id, * FROM first_facts
    UNION ALL
    SELECT 'customer', customer_id, * FROM first_facts WHERE customer_id IS NOT NULL
),
chosen AS (
    SELECT lookup, id FROM keyed GROUP BY lookup, id
    QUALIFY row_number() OVER (PARTITION BY lookup ORDER BY count(*) DESC, id) = 1
        OR row_number() OVER (PARTITION BY lookup ORDER BY count(*), id) = 1
)
SELECT lookup, order_id, product_id, customer_id, order_date AS full_date, amount, units
FROM keyed JOIN chosen USING (lookup, id)
