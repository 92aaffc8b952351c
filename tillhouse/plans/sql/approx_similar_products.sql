WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM sales WHERE customer_id IS NOT NULL
    GROUP BY customer_id, product_id
    QUALIFY buyers >= 5
)
SELECT one.product_id AS product_id_1, two.product_id AS product_id_2, count(*) AS shared_buyers,
    shared_buyers / (one.buyers + two.buyers - shared_buyers) AS similarity
FROM bought one JOIN bought two USING (customer_id)
WHERE product_id_1 < product_id_2
GROUP BY product_id_1, product_id_2, one.buyers, two.buyers
HAVING 5 * shared_buyers >= 2 * (one.buyers + two.buyers - shared_buyers)
