SELECT * FROM feed_facts
UNION ALL
SELECT * FROM first_facts ANTI JOIN feed_facts USING (order_id, product_id)
