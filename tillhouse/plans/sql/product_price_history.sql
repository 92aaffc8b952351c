WITH states AS (
    SELECT DISTINCT ON (product_id, event_time) product_id, price, event_time AS valid_from
    FROM (FROM product_feed UNION ALL BY NAME FROM src_products)
    ORDER BY event_id DESC
),
starts AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR price IS DISTINCT FROM lag(price) OVER in_time
)
SELECT *,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM starts
