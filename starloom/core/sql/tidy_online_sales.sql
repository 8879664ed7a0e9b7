-- Online staging with text trimmed and 'n.a.' for null text. `staged` is the row as stored.
SELECT online_sales_key, sales_amount, full_date, birth_date, entity_key, weight_num, unit_cost,
       unit_price, yearly_income, total_children, number_children_at_home, number_cars_owned,
       date_first_purchase, ta_insert_dt,
       coalesce(trim(COLUMNS(* EXCLUDE (
           online_sales_key, sales_amount, full_date, birth_date, entity_key, weight_num, unit_cost,
           unit_price, yearly_income, total_children, number_children_at_home, number_cars_owned,
           date_first_purchase, ta_insert_dt
       )), ' '), 'n.a.'),
       staged
FROM staged_online AS staged
