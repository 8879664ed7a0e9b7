-- Core sales with zero for missing amounts and -1 for missing links.
SELECT sales_order_id, source_system, order_dt, quantity, coalesce(COLUMNS('_3nf_id$'), -1),
       coalesce(sales_amount, 0) AS sales, coalesce(cost, 0) AS cost,
       coalesce(sales_amount, 0) - coalesce(cost, 0) AS profit
FROM core_sales
