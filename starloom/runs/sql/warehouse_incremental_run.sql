WITH runs (run_day, sees_before) AS (
    VALUES (DATE '2024-07-01', DATE '2024-07-01'), (DATE '2025-01-15', DATE 'infinity')
), snapshots AS (
    SELECT run_day, trim(customer_label, ' ') AS label,
           coalesce(trim(occupation, ' '), 'n.a.') AS job,
           ([coalesce(trim(text, ' '), 'n.a.')
             FOR text IN [customer_name, gender, education, occupation, house_owner_flag]],
            [coalesce(n, -1) FOR n IN [total_children, number_children_at_home, number_cars_owned]],
            coalesce(birth_date, DATE '1900-01-01'), coalesce(round(yearly_income, 2), 0)) AS state
    FROM ${staging.first_online_sales} JOIN runs ON delivery_dt < sees_before
    WHERE label <> 'N/A'
    QUALIFY row_number() OVER (
        PARTITION BY run_day, label ORDER BY full_date DESC, online_sales_key DESC
    ) = 1
), versions AS (
    SELECT *, min(run_day) OVER (PARTITION BY label, state) AS start_dt FROM snapshots
), facts AS (
    SELECT *, (SELECT min(run_day) FROM runs WHERE delivery_dt < sees_before) AS load_dt
    FROM ${runs.delivered_sales}
)
SELECT sales_order_id, sales_amount, load_dt, coalesce(label, 'N/A') AS customer_label,
       coalesce(job, 'n.a.') AS occupation,
       coalesce(start_dt, DATE '1900-01-01') AS customer_start_dt
FROM facts LEFT JOIN versions ON label = customer_label AND run_day = load_dt
