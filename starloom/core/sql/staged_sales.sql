-- The sales of both staging tables, with their links shown as source ids.
SELECT concat_ws('|', 'AW', sales_order_number, sales_order_date,
                 coalesce(product_key::TEXT, 'n.a.')) AS sales_order_id,
       sales_order_date AS order_dt, total_sales AS sales_amount, cost, quantity, unit_price,
       coalesce('AW_PROD|' || product_key, '-1') AS product_ref,
       '-1' AS customer_ref,
       '-1' AS store_ref,
       coalesce('EMP|' || nullif(trim(staged.employee_id, ' '), 'N/A'), '-1') AS employee_ref,
       coalesce('RESELLER|' || reseller_key, '-1') AS reseller_ref,
       reseller_city AS city, reseller_state AS state, reseller_country AS country
FROM ${core.kept_reseller_lines}
UNION ALL
SELECT concat_ws('|', 'CT', sales_order_number, online_sales_key),
       full_date, sales_amount, unit_cost, NULL, unit_price,
       coalesce('CT_PROD|' || trim(staged.product_description, ' '), '-1'),
       coalesce('CUST|' || nullif(trim(staged.customer_label, ' '), 'N/A'), '-1'),
       coalesce('STORE|' || entity_key, '-1'),
       '-1',
       '-1',
       city_name, state_province_name, region_country_name
FROM ${core.tidy_online_sales}
WHERE full_date IS NOT NULL
