WITH summaries AS (
    SELECT is_after, date_trunc('month', order_date)::DATE AS month, product_id, count(*) AS facts,
        sum(amount)::DECIMAL(22, 2) AS revenue, sum(units)::BIGINT AS units
    FROM (SELECT false AS is_after, * FROM first_facts UNION ALL SELECT true, * FROM merged_facts)
    GROUP BY ALL
)
SELECT month, product_id, facts, revenue, units, count(*) = 1 AS changed
FROM summaries
GROUP BY ALL
HAVING bool_or(is_after)
