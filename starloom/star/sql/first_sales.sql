-- One core sale per id.
SELECT DISTINCT ON (sales_order_id) * FROM core_sales ORDER BY insert_dt, sales_surr_id
