WITH
-- Both extracts, told apart by the number of the load that brings them.
all_customers AS (
    SELECT 1 AS load_no, * FROM src_customers UNION ALL SELECT 2, * FROM next_customers
),
all_products AS (
    SELECT 1 AS load_no, * FROM src_products UNION ALL SELECT 2, * FROM next_products
),
all_orders AS (
    SELECT 1 AS load_no, * FROM src_orders UNION ALL SELECT 2, * FROM next_orders
),
all_items AS (
    SELECT 1 AS load_no, * FROM src_order_items UNION ALL SELECT 2, * FROM next_order_items
),

-- Sales regions by remainder of the customer id, and categories by keyword in order of precedence.
region_rules (remainder, region_name) AS (
    VALUES (0, 'North'), (1, 'South'), (2, 'East'), (3, 'West')
),
category_rules (precedence, category_name, keywords) AS (
    VALUES
        (1, 'Accessories', 'mouse'),
        (2, 'Peripherals', 'keyboard'),
        (3, 'Audio', 'headphone|headset|earbud'),
        (4, 'Hubs', 'hub'),
        (5, 'Storage', 'ssd|hdd|storage'),
        (6, 'Furniture', 'chair|desk'),
        (7, 'Other', '')
),
name_categories AS (
    SELECT name, arg_min(category_name, precedence) AS category_name, count(*) - 1 AS rules_matched
    FROM (SELECT name FROM all_products UNION SELECT name FROM product_feed)
    JOIN category_rules ON regexp_matches(lower(coalesce(name, '')), keywords)
    GROUP BY name
),
placed_customers AS (
    SELECT load_no, customer_id, name AS customer_name, email, region_name
    FROM all_customers
    JOIN region_rules ON remainder = if(customer_id % 4 < 0, 3, customer_id % 4)
),
valid_overrides AS (
    SELECT customer_id, region_name AS chosen_region
    FROM region_overrides SEMI JOIN region_rules USING (region_name)
),
classified_products AS (
    SELECT load_no, product_id, p.name AS product_name, category_name, rules_matched, price
    FROM all_products p JOIN name_categories c ON p.name IS NOT DISTINCT FROM c.name
),
all_sales AS (
    SELECT load_no, order_id, product_id, customer_id, order_date,
        sum(quantity::DECIMAL(20, 0) * price)::DECIMAL(22, 2) AS amount,
        sum(quantity)::BIGINT AS units
    FROM all_items
    JOIN all_orders USING (load_no, order_id)
    JOIN all_products USING (load_no, product_id)
    GROUP BY ALL
),
all_facts AS (SELECT * FROM all_sales WHERE order_date IS NOT NULL),

-- What the first load stores, and what is stored once the next has been merged in.
first_customers AS (SELECT * EXCLUDE (load_no) FROM placed_customers WHERE load_no = 1),
first_products AS (SELECT * EXCLUDE (load_no) FROM classified_products WHERE load_no = 1),
first_facts AS (SELECT * EXCLUDE (load_no) FROM all_facts WHERE load_no = 1),
next_facts AS (SELECT * EXCLUDE (load_no) FROM all_facts WHERE load_no = 2),
merged_customers AS (
    SELECT * EXCLUDE (load_no) FROM placed_customers
    QUALIFY load_no = max(load_no) OVER (PARTITION BY customer_id)
),
merged_products AS (
    SELECT * EXCLUDE (load_no) FROM classified_products
    QUALIFY load_no = max(load_no) OVER (PARTITION BY product_id)
),
merged_facts AS (
    SELECT * EXCLUDE (load_no) FROM all_facts
    QUALIFY load_no = max(load_no) OVER (PARTITION BY order_id, product_id)
),

-- The first facts with unknown figures as zero, and what is derived from them.
sales AS (
    SELECT order_id, product_id, customer_id, order_date,
        date_trunc('month', order_date)::DATE AS month,
        coalesce(amount, 0) AS amount, coalesce(units, 0) AS units
    FROM first_facts
),
calendar_revenue AS (
    SELECT full_date, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        FROM sales
    ) AS calendar (full_date)
    LEFT JOIN sales ON order_date = full_date
    GROUP BY ALL
),
product_baskets AS (SELECT product_id, count(*) AS baskets FROM sales GROUP BY ALL),
partners AS (
    SELECT mine.product_id, theirs.product_id AS partner_id, count(*) AS together
    FROM sales mine JOIN sales theirs USING (order_id)
    WHERE mine.product_id != theirs.product_id
    GROUP BY ALL
),

-- The latest usable event of each order line, as a fact.
feed_facts AS (
    SELECT order_id, product_id, customer_id, order_date,
        (quantity::DECIMAL(20, 0) * price)::DECIMAL(22, 2) AS amount, quantity::BIGINT AS units
    FROM order_feed JOIN next_products USING (product_id)
    WHERE order_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY event_time DESC, event_id DESC
    )
),

-- Each CSV record with its three fields, their typed values and the reason to reject it, if any.
csv_fields AS (
    SELECT entity, file_name, line_text, regexp_full_match(record, three_fields) AS is_sound,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN [
                regexp_extract(record, three_fields, 1),
                regexp_extract(record, three_fields, 2),
                regexp_extract(record, three_fields, 3)
            ]
        ] AS texts
    FROM (
        SELECT *,
            '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$'
                AS three_fields,
            bool_or(entity = 'orders' AND line_no = 1 AND line_text = 'order_id,customer_id')
                OVER (PARTITION BY entity, file_name) AS is_dateless,
            line_text || if(is_dateless, ',2025-10-01', '') AS record
        FROM csv_lines
        WHERE entity IN ('customers', 'products', 'orders', 'order_items')
    )
    WHERE line_no != 1 AND line_text != ''
),
csv_records AS (
    SELECT entity, file_name, line_text, texts[2] AS name, texts[3] AS email,
        [if(t SIMILAR TO '[+-]?[0-9]+', try_cast(t AS BIGINT), NULL) FOR t IN texts] AS ids,
        try_cast(ids[3] AS INT) AS quantity,
        if(texts[3] SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(texts[3] AS DECIMAL(10, 2)), NULL)
            AS price,
        if(texts[3] SIMILAR TO '\d{4}-\d\d-\d\d' AND texts[3] > '0001', try(texts[3]::DATE), NULL)
            AS order_date,
        CASE
            WHEN NOT is_sound THEN 'malformed'
            WHEN texts[1] IS NOT NULL AND ids[1] IS NULL
                OR entity LIKE 'order%' AND texts[2] IS NOT NULL AND ids[2] IS NULL
                OR entity = 'customers' AND (length(name) > 100 OR length(email) > 150)
                OR entity = 'products' AND length(name) > 200
                OR entity = 'products' AND texts[3] IS NOT NULL AND price IS NULL
                OR entity = 'orders' AND texts[3] IS NOT NULL AND order_date IS NULL
                OR entity = 'order_items' AND texts[3] IS NOT NULL AND quantity IS NULL
                THEN 'bad_value'
            WHEN ids[1] IS NULL OR entity = 'order_items' AND ids[2] IS NULL THEN 'missing_key'
        END AS reason
    FROM csv_fields
),
csv_products AS (
    SELECT ids[1] AS product_id, name, price
    FROM csv_records WHERE entity = 'products' AND reason IS NULL
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1
),
csv_orders AS (
    SELECT ids[1] AS order_id, ids[2] AS customer_id, order_date
    FROM csv_records WHERE entity = 'orders' AND reason IS NULL
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
),
csv_items AS (
    SELECT ids[1] AS order_id, ids[2] AS product_id, sum(quantity)::BIGINT AS quantity
    FROM csv_records WHERE entity = 'order_items' AND reason IS NULL
    GROUP BY ALL
)
