WITH versions AS (
    SELECT *, date_trunc('month', start_dt)::DATE AS month_start,
           row_number() OVER (PARTITION BY customer_label ORDER BY start_dt, customer_surr_id)
               AS nth
    FROM dim_customers WHERE customer_surr_id <> -1
), months AS (
    SELECT month_start, count(*) AS versions_opened, count(*) FILTER (nth = 1) AS new_customers,
           count(DISTINCT customer_label) FILTER (nth > 1) AS changed_customers
    FROM versions GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM versions
        WHERE is_active <> 'Y' AND date_trunc('month', end_dt) = m.month_start) AS versions_closed,
       (sum(new_customers) OVER (ORDER BY month_start))::BIGINT AS customers_to_date
FROM months m
