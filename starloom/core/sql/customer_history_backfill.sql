WITH daily AS (
    SELECT DISTINCT ON (customer_label, full_date) *
    FROM ${core.customer_states}
    WHERE full_date IS NOT NULL
    ORDER BY online_sales_key DESC
), opened AS (
    SELECT * FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_label ORDER BY full_date)
)
SELECT customer_label, full_date AS start_dt,
       coalesce(lead(full_date) OVER later - 1, DATE '9999-12-31') AS end_dt,
       if(lead(full_date) OVER later IS NULL, 'Y', 'N') AS is_active, attributes.*
FROM opened
WINDOW later AS (PARTITION BY customer_label ORDER BY full_date)
