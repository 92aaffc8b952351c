SELECT customer_id, customer_name, email, coalesce(chosen_region, region_name) AS region_name
FROM merged_customers
LEFT JOIN (FROM valid_overrides SEMI JOIN src_customers USING (customer_id)) USING (customer_id)
