SELECT phase, order_date AS full_date, count(*) AS facts,
    sum(amount)::DECIMAL(22, 2) AS revenue, sum(units)::BIGINT AS units
FROM (
    SELECT 'stopped' AS phase, * FROM first_facts UNION ALL SELECT 'restarted', * FROM merged_facts
)
GROUP BY ALL
