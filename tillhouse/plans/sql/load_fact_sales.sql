WITH actions AS (
    SELECT order_id, product_id, CASE
        WHEN min(load_no) = 2 THEN 'inserted'
        WHEN max(load_no) = 1 THEN 'kept'
        WHEN count(DISTINCT (customer_id, order_date, amount, units)) = 2 THEN 'updated'
        ELSE 'unchanged'
    END AS action
    FROM all_facts GROUP BY order_id, product_id
)
SELECT order_id, product_id, customer_id, order_date AS full_date,
    amount::DECIMAL(12, 2) AS total_amount, units::INT AS total_quantity, action
FROM merged_facts JOIN actions USING (order_id, product_id)
