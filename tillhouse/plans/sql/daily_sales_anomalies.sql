WITH judged AS (
    SELECT today.full_date, today.revenue, list_sort(list(earlier.revenue))[4] AS baseline
    FROM (SELECT *, unnest([7, 14, 21, 28, 35, 42, 49]) AS back FROM calendar_revenue) today
    JOIN calendar_revenue earlier ON earlier.full_date = today.full_date - back
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT *, if(revenue > baseline, 'spike', 'drop') AS direction
FROM judged
WHERE baseline > 0 AND (revenue > 2 * baseline OR 2 * revenue < baseline)
