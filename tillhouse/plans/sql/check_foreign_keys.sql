SELECT constraint_name, missing_id, count(*) AS child_rows
FROM (
    SELECT 'orders_customer', customer_id
    FROM src_orders ANTI JOIN src_customers USING (customer_id)
    UNION ALL
    SELECT 'items_order', order_id
    FROM src_order_items ANTI JOIN src_orders USING (order_id)
    UNION ALL
    SELECT 'items_product', product_id
    FROM src_order_items ANTI JOIN src_products USING (product_id)
) AS orphans (constraint_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
