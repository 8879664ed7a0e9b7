WITH found AS (
    SELECT sales_order_id, order_dt, [
        (SELECT max(date_surr_id) FROM dim_dates d
         WHERE d.full_date = nullif(s.order_dt, DATE '1900-01-01')),
        (SELECT max(customer_surr_id) FROM dim_customers d
         WHERE d.customer_3nf_id = nullif(s.customer_3nf_id, -1)),
        (SELECT max(product_surr_id) FROM dim_products d
         WHERE d.product_3nf_id = nullif(s.product_3nf_id, -1)),
        (SELECT max(employee_surr_id) FROM dim_employees d
         WHERE d.employee_3nf_id = nullif(s.employee_3nf_id, -1)),
        (SELECT max(geography_surr_id) FROM dim_geography d
         WHERE d.geography_3nf_id = nullif(s.geography_3nf_id, -1)),
        (SELECT max(reseller_surr_id) FROM dim_resellers d
         WHERE d.reseller_3nf_id = nullif(s.reseller_3nf_id, -1)),
        (SELECT max(store_surr_id) FROM dim_stores d
         WHERE d.store_3nf_id = nullif(s.store_3nf_id, -1))
    ] AS late
    FROM ${star.first_sales} s
), repaired AS (
    SELECT *, [date_surr_id, customer_surr_id, product_surr_id, employee_surr_id,
               geography_surr_id, reseller_surr_id, store_surr_id] AS stored,
           [if(stored[n] = -1, coalesce(late[n], -1), stored[n]) FOR n IN range(1, 8)] AS links
    FROM fct_sales_orders LEFT JOIN found USING (sales_order_id)
), moved AS (
    SELECT * REPLACE (if(links[1] = stored[1], sales_dt, order_dt) AS sales_dt) FROM repaired
)
SELECT sales_order_surr_id, sales_order_id, sales_dt,
       date_trunc('month', sales_dt)::DATE AS sales_month,
       links[1] AS date_surr_id, links[2] AS customer_surr_id, links[3] AS product_surr_id,
       links[4] AS employee_surr_id, links[5] AS geography_surr_id, links[6] AS reseller_surr_id,
       links[7] AS store_surr_id, sales_amount,
       len([n FOR n IN range(1, 8) IF links[n] <> stored[n]]) AS links_repaired, insert_dt,
       if(links = stored, update_dt, TIMESTAMP '2025-01-15') AS update_dt
FROM moved
