-- Grows each frequent set by one higher id at a time, keeping the baskets that hold it.
WITH RECURSIVE bar AS (
    SELECT greatest(5, (count(DISTINCT order_id) + 999) // 1000) AS least_baskets FROM sales
),
common AS (
    SELECT order_id, product_id FROM sales JOIN product_baskets USING (product_id)
    WHERE baskets >= (SELECT least_baskets FROM bar)
),
held (order_id, ids) AS (
    SELECT order_id, [product_id] FROM common
    UNION ALL
    SELECT order_id, list_append(ids, product_id) AS grown
    FROM held JOIN common USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT least_baskets FROM bar)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets
FROM held
WHERE len(ids) > 1
GROUP BY ids
