SELECT customer_id, coalesce(chosen_region, region_name) AS region_name,
    if(chosen_region IS NULL, 'rule', 'manual') AS assigned_by
FROM first_customers LEFT JOIN valid_overrides USING (customer_id)
