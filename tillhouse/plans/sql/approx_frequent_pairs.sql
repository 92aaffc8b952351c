SELECT product_id AS product_id_1, partner_id AS product_id_2, together
FROM partners
WHERE product_id < partner_id AND together * 500 >= (SELECT count(DISTINCT order_id) FROM sales)
