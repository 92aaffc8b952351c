SELECT 'region' AS dimension, region_name AS member_name, remainder + 1 AS member_id,
    remainder + 1 AS previous_member_id, count(customer_id) AS used_by
FROM region_rules LEFT JOIN merged_customers USING (region_name)
GROUP BY region_name, remainder
UNION ALL
SELECT 'category', category_name, precedence, precedence, count(product_id)
FROM category_rules LEFT JOIN merged_products USING (category_name)
GROUP BY category_name, precedence
