SELECT DISTINCT ON (employee_id)
       'AW|' || employee_id AS employee_nk, salesperson_fullname AS employee_fullname,
       salesperson_title AS employee_title, email_address
FROM ${core.tidy_reseller_lines}
WHERE staged.employee_id IS NOT NULL
ORDER BY ta_insert_dt, sales_order_number, employee_fullname, employee_title, email_address
