SELECT * FROM ${staging.first_online_sales} ANTI JOIN staged_online USING (online_sales_key)
