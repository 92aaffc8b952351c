-- Prices are wrapped in lists, to tell an event's null price from the absence of an event.
WITH lines AS (
    SELECT order_id, product_id, min(event_time) AS ordered_at,
        last(quantity ORDER BY event_time, event_id) AS quantity
    FROM order_feed GROUP BY ALL
),
priced AS (
    SELECT order_id, product_id, ordered_at, quantity,
        coalesce(
            arg_max([e.price], (event_time, event_id)) FILTER (event_time <= ordered_at),
            [listed.price]
        )[1] AS price_then,
        coalesce(
            arg_max([e.price], (event_time, event_id)) FILTER (event_id IS NOT NULL), [listed.price]
        )[1] AS price_now
    FROM lines
    LEFT JOIN src_products listed USING (product_id)
    LEFT JOIN product_feed e USING (product_id)
    GROUP BY order_id, product_id, ordered_at, quantity, listed.price
)
SELECT *, (quantity::BIGINT * price_then)::DECIMAL(22, 2) AS amount_then,
    (quantity::BIGINT * price_now)::DECIMAL(22, 2) AS amount_now
FROM priced
