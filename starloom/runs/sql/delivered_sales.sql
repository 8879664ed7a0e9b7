-- The dated sales that the deliveries which are not refused bring into an empty warehouse.
SELECT 'reseller' AS channel,
       concat_ws('|', 'AW', line.sales_order_number, line.sales_order_date,
                 coalesce(line.product_key::TEXT, 'n.a.')) AS sales_order_id,
       line.sales_order_date AS sales_dt, line.total_sales AS sales_amount, line.cost,
       coalesce(line.reseller_country, 'n.a.') AS country, NULL AS customer_label, delivery_dt
FROM ${staging.accepted_reseller_rows}
WHERE NOT refused
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY delivery_dt, line) = 1
UNION ALL
SELECT 'online',
       concat_ws('|', 'CT', coalesce(trim(sales_order_number, ' '), 'n.a.'), online_sales_key),
       full_date, sales_amount, unit_cost,
       coalesce(trim(region_country_name, ' '), 'n.a.'), trim(customer_label, ' '), delivery_dt
FROM ${staging.first_online_sales}
WHERE full_date IS NOT NULL
