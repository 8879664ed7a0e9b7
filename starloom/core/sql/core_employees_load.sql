-- Unstated: employee_surr_id
SELECT DISTINCT ON (employee_id)
       employee_id AS employee_business_id, salesperson_fullname AS name,
       salesperson_title AS title, email_address AS email, 'EMP|' || employee_id AS source_id
FROM ${core.tidy_reseller_lines}
WHERE coalesce(staged.employee_id, staged.salesperson_fullname) IS NOT NULL AND employee_id <> 'N/A'
ORDER BY ta_insert_dt, sales_order_number, name, title, email
