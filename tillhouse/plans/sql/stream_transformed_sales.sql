SELECT order_id, customer_id, product_id, order_date,
    amount::DECIMAL(31, 2) AS total_amount, units AS total_quantity
FROM all_sales
WHERE load_no = 2
