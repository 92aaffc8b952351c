SELECT if(load_no = 1, 'src_order_items', 'next_order_items') AS table_name, order_id, product_id,
    count(*) AS row_count, count(DISTINCT [quantity]) > 1 AS conflicting
FROM all_items
GROUP BY ALL
HAVING row_count > 1
