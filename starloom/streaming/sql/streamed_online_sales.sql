-- One row per key of the readable online rows, whatever else their deliveries hold.
SELECT sale.*, delivery_dt
FROM ${staging.accepted_online_rows}
QUALIFY row_number() OVER (PARTITION BY sale.online_sales_key ORDER BY delivery_dt, sale) = 1
