-- Unstated: sales_order_surr_id, date_surr_id
SELECT sales_order_surr_id AS old_id, sales_order_id, 'stored' AS loaded_by, sales_dt,
       date_surr_id AS old_date_id, customer_surr_id, product_surr_id, employee_surr_id,
       geography_surr_id, reseller_surr_id, store_surr_id, sales_amount, cost,
       profit::DECIMAL(20, 4) AS profit
FROM fct_sales_orders
UNION ALL
SELECT 0, sales_order_id, if(insert_dt < TIMESTAMP '2022-01-01', 'batch', 'stream'), sales_dt,
       if(sales_dt = DATE '1900-01-01', -1,
          (SELECT coalesce(max(date_surr_id), 0) FROM dim_dates WHERE full_date = s.sales_dt)),
       customer_surr_id, product_surr_id, employee_surr_id, geography_surr_id, reseller_surr_id,
       store_surr_id, sales_amount, cost, profit
FROM ${star.sales_facts} s ANTI JOIN fct_sales_orders USING (sales_order_id)
