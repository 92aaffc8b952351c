WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, translate(
        nullif(trim(email, ' '), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS email
    FROM all_customers
),
reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM held
    UNION
    SELECT reachable.customer_id, theirs.customer_id
    FROM reachable JOIN held mine ON mine.customer_id = other_id JOIN held theirs USING (email)
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
