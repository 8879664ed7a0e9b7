SELECT * EXCLUDE (delivery_dt) FROM ${staging.first_online_sales}
