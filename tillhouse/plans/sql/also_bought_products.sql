SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id))::INT AS place,
    partner_id, together
FROM partners
QUALIFY place <= 5
