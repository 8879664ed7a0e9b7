WITH active AS (
    SELECT DISTINCT ON (customer_label) customer_label AS label, customer_surr_id, start_dt
    FROM core_customers WHERE is_active = 'Y' ORDER BY customer_surr_id DESC
)
SELECT concat_ws('|', 'AW', sales_order_number, coalesce(product_key::TEXT, 'n.a.'),
                 sales_order_date) AS sales_nk,
       'AW|' || sales_order_number AS order_nk, sales_order_date AS event_dt,
       -1 AS customer_id, DATE '1900-01-01' AS customer_start_dt, NULL AS store_nk,
       'AW|' || coalesce(sales_territory_key::TEXT, 'n.a.') AS territory_nk,
       quantity, unit_price, total_sales AS sales_amt, cost AS cost_amt
FROM ${core.kept_reseller_lines}
UNION ALL
SELECT concat_ws('|', 'CT', sales_order_number, online_sales_key), 'CT|' || sales_order_number,
       full_date, coalesce(customer_surr_id, -1), coalesce(start_dt, DATE '1900-01-01'),
       'CT|' || coalesce(entity_key::TEXT, 'n.a.'), NULL, NULL, unit_price, sales_amount, NULL
FROM ${core.tidy_online_sales} LEFT JOIN active ON label = trim(staged.customer_label, ' ')
WHERE full_date IS NOT NULL
