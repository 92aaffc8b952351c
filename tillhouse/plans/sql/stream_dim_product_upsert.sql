WITH latest AS (
    SELECT * FROM (FROM product_feed UNION ALL BY NAME FROM src_products)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY event_time DESC NULLS LAST, event_id DESC
    )
)
SELECT product_id, latest.name AS product_name, category_name, price, event_time AS updated_at
FROM latest JOIN name_categories ON latest.name IS NOT DISTINCT FROM name_categories.name
