-- The readable reseller rows as a typed `line`, with whether their delivery is refused.
SELECT delivery_dt,
       bool_or(flaw IS NOT NULL) OVER (PARTITION BY delivery_dt) AS refused,
       {
           sales_order_number: trim(sales_order_number, ' '),
           sales_order_date: v.sales_order_date,
           sales_order_date_day_of_week: nullif(trim(sales_order_date_day_of_week, ' '), ''),
           quantity: v.quantity,
           unit_price: v.unit_price,
           total_sales: v.total_sales,
           cost: v.cost,
           product_key: v.product_key,
           product_name: nullif(trim(product_name, ' '), ''),
           reseller_key: v.reseller_key,
           reseller_name: nullif(trim(reseller_name, ' '), ''),
           reseller_business_type: nullif(trim(reseller_business_type, ' '), ''),
           reseller_city: nullif(trim(reseller_city, ' '), ''),
           reseller_state: nullif(trim(reseller_state, ' '), ''),
           reseller_country: nullif(trim(reseller_country, ' '), ''),
           employee_id: nullif(trim(employee_id, ' '), ''),
           salesperson_fullname: nullif(trim(salesperson_fullname, ' '), ''),
           salesperson_title: nullif(trim(salesperson_title, ' '), ''),
           email_address: nullif(trim(email_address, ' '), ''),
           sales_territory_key: v.sales_territory_key,
           assigned_sales_territory: nullif(trim(assigned_sales_territory, ' '), ''),
           sales_territory_region: nullif(trim(sales_territory_region, ' '), ''),
           sales_territory_country: nullif(trim(sales_territory_country, ' '), ''),
           sales_territory_group: nullif(trim(sales_territory_group, ' '), ''),
           target: v.target,
           target_date: v.target_date,
           target_date_day_of_week: nullif(trim(target_date_day_of_week, ' '), '')
       } AS line
FROM ${staging.judged_reseller_rows}
WHERE NOT keyless
QUALIFY flaw IS NULL
