SELECT mine.product_id AS antecedent_id, partner_id AS consequent_id, together,
    together / mine.baskets AS confidence,
    confidence / (theirs.baskets / (SELECT count(DISTINCT order_id) FROM sales)) AS lift
FROM partners
JOIN product_baskets mine USING (product_id)
JOIN product_baskets theirs ON theirs.product_id = partner_id
WHERE together >= 3
