WITH runs (start_dt, sees_before) AS (
    VALUES (DATE '2023-01-01', TIMESTAMP '2023-01-01'), (DATE '2025-01-15', TIMESTAMP 'infinity')
), snapshots AS (
    SELECT *, upper(replace(place, 'ß', 'SS')) AS geography_nk
    FROM ${core.customer_states} JOIN runs ON ta_insert_dt < sees_before
    WHERE customer_label <> 'N/A'
    QUALIFY row_number() OVER (
        PARTITION BY start_dt, customer_label ORDER BY full_date DESC, online_sales_key DESC
    ) = 1
), opened AS (
    SELECT * FROM snapshots
    QUALIFY start_dt = min(start_dt) OVER (
        PARTITION BY customer_label, state, geography_nk, ifnull(date_first_purchase, '1900-01-01')
    )
)
SELECT customer_label, start_dt,
       coalesce(lead(start_dt) OVER later - 1, DATE '9999-12-31') AS end_dt,
       if(lead(start_dt) OVER later IS NULL, 'Y', 'N') AS is_active,
       attributes.*, date_first_purchase, geography_nk
FROM opened
WINDOW later AS (PARTITION BY customer_label ORDER BY start_dt)
