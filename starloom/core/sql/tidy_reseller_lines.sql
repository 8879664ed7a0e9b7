-- Reseller staging with text trimmed and 'n.a.' for null text. `staged` is the row as stored.
SELECT sales_order_date, quantity, unit_price, total_sales, cost, product_key, reseller_key,
       sales_territory_key, target, target_date, ta_insert_dt,
       coalesce(trim(COLUMNS(* EXCLUDE (
           sales_order_date, quantity, unit_price, total_sales, cost, product_key, reseller_key,
           sales_territory_key, target, target_date, ta_insert_dt
       )), ' '), 'n.a.'),
       staged
FROM staged_reseller AS staged
