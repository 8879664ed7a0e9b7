SELECT * EXCLUDE (sales_month, quantity, unit_price, source_id, insert_dt) FROM ${star.sales_facts}
