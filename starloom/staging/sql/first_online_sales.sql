-- One row per key of the deliveries that are not refused.
SELECT sale.*, delivery_dt
FROM ${staging.accepted_online_rows}
WHERE NOT refused
QUALIFY row_number() OVER (PARTITION BY sale.online_sales_key ORDER BY delivery_dt, sale) = 1
