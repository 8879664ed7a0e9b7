-- Each core sale with the star's keys.
SELECT sales_order_id,
       coalesce(order_dt, DATE '1900-01-01') AS sales_dt,
       date_trunc('month', sales_dt)::DATE AS sales_month,
       (SELECT coalesce(max(customer_surr_id), -1) FROM dim_customers d
        WHERE d.customer_3nf_id = coalesce(s.customer_3nf_id, -1)) AS customer_surr_id,
       (SELECT coalesce(max(product_surr_id), -1) FROM dim_products d
        WHERE d.product_3nf_id = coalesce(s.product_3nf_id, -1)) AS product_surr_id,
       (SELECT coalesce(max(employee_surr_id), -1) FROM dim_employees d
        WHERE d.employee_3nf_id = coalesce(s.employee_3nf_id, -1)) AS employee_surr_id,
       (SELECT coalesce(max(geography_surr_id), -1) FROM dim_geography d
        WHERE d.geography_3nf_id = coalesce(s.geography_3nf_id, -1)) AS geography_surr_id,
       (SELECT coalesce(max(reseller_surr_id), -1) FROM dim_resellers d
        WHERE d.reseller_3nf_id = coalesce(s.reseller_3nf_id, -1)) AS reseller_surr_id,
       (SELECT coalesce(max(store_surr_id), -1) FROM dim_stores d
        WHERE d.store_3nf_id = coalesce(s.store_3nf_id, -1)) AS store_surr_id,
       sales_amount, cost, coalesce(sales_amount, 0) - coalesce(cost, 0) AS profit,
       quantity, unit_price, coalesce(source_id, sales_order_id) AS source_id, insert_dt
FROM ${star.first_sales} s
