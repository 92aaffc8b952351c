WITH RECURSIVE links AS (
    SELECT mine.product_id AS other_id, partner_id
    FROM partners
    JOIN product_baskets mine USING (product_id)
    JOIN product_baskets theirs ON theirs.product_id = partner_id
    WHERE together >= 3 AND 10 * together >= mine.baskets + theirs.baskets - together
),
reachable (product_id, other_id) AS (
    SELECT product_id, product_id FROM product_baskets
    UNION
    SELECT product_id, partner_id FROM reachable JOIN links USING (other_id)
)
SELECT product_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
