SELECT concat_ws('|', 'AW', target_date, employee_id, coalesce(sales_territory_key::TEXT, 'n.a.'))
           AS target_nk,
       target_date, employee_id, sales_territory_key,
       first(target ORDER BY ta_insert_dt, target) AS target_amt
FROM ${core.tidy_reseller_lines}
WHERE target_date IS NOT NULL AND target IS NOT NULL
GROUP BY ALL
