SELECT phase, date_trunc('month', coalesce(stored.order_date, staged.order_date))::DATE AS month,
    CASE
        WHEN stored.order_date IS NULL THEN 'missing'
        WHEN staged.order_date IS NULL THEN 'unstaged'
        WHEN stored.order_date != staged.order_date
            OR stored.customer_id IS DISTINCT FROM staged.customer_id
            OR stored.amount IS DISTINCT FROM staged.amount
            OR stored.units IS DISTINCT FROM staged.units THEN 'different'
        ELSE 'equal'
    END AS verdict,
    count(*) AS facts,
    sum(stored.amount)::DECIMAL(22, 2) AS stored_total,
    sum(staged.amount)::DECIMAL(22, 2) AS staged_total
FROM (
    SELECT 'before' AS phase, * FROM first_facts UNION ALL SELECT 'after', * FROM merged_facts
) AS stored
FULL JOIN (SELECT unnest(['before', 'after']) AS phase, * FROM next_facts) AS staged
    USING (phase, order_id, product_id)
GROUP BY ALL
