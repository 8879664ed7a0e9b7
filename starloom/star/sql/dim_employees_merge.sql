-- Unstated: employee_surr_id
SELECT coalesce(d.employee_surr_id, 0) AS old_id, source_id,
       coalesce(s.employee_business_id, d.employee_business_id) AS employee_business_id,
       coalesce(s.name, d.name) AS name,
       coalesce(s.title, d.title) AS title,
       coalesce(s.email, d.email) AS email,
       coalesce(d.insert_dt, TIMESTAMP '2025-01-15') AS insert_dt,
       if(s.source_id IS NULL, d.update_dt, TIMESTAMP '2025-01-15') AS update_dt
FROM dim_employees d FULL JOIN ${core.core_employees_load} s USING (source_id)
