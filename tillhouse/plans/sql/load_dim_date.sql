WITH dates AS (
    SELECT order_date AS full_date, min(load_no) AS first_load,
        (row_number() OVER (ORDER BY min(load_no), order_date))::INT AS date_id
    FROM all_orders WHERE order_date IS NOT NULL
    GROUP BY order_date
)
SELECT full_date, date_id, if(first_load = 1, date_id, NULL) AS previous_date_id,
    day(full_date)::INT AS day, month(full_date)::INT AS month, year(full_date)::INT AS year,
    dayofweek(full_date)::INT AS weekday, first_load
FROM dates
