-- Unstated: sales_order_surr_id
SELECT * EXCLUDE (insert_dt) FROM ${star.sales_facts}
