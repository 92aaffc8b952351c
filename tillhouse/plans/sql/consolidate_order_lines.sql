SELECT order_id, product_id, sum(quantity)::BIGINT AS quantity, count(*) AS source_rows
FROM src_order_items
GROUP BY ALL
