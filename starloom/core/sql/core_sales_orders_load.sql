-- Unstated: sales_surr_id
SELECT * FROM ${core.staged_sales} ANTI JOIN core_sales USING (sales_order_id)
