WITH states AS (
    SELECT *, ta_insert_dt::DATE AS load_day,
           row_number() OVER (
               PARTITION BY customer_label ORDER BY full_date NULLS FIRST, online_sales_key
           ) AS recency
    FROM ${core.customer_states}
), daily AS (
    SELECT DISTINCT customer_label, load_day AS start_dt,
           max(recency) OVER (PARTITION BY customer_label ORDER BY load_day) AS recency
    FROM states
), opened AS (
    SELECT * FROM daily JOIN states USING (customer_label, recency)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_label ORDER BY start_dt)
)
SELECT customer_label, start_dt,
       coalesce(lead(start_dt) OVER later - 1, DATE '9999-12-31') AS end_dt,
       if(lead(start_dt) OVER later IS NULL, 'Y', 'N') AS is_active, attributes.*
FROM opened
WINDOW later AS (PARTITION BY customer_label ORDER BY start_dt)
