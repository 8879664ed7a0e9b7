-- Unstated: reseller_surr_id
SELECT DISTINCT ON (reseller_key)
       'RESELLER|' || coalesce(reseller_key::TEXT, 'n.a.') AS source_id, reseller_name,
       reseller_business_type, reseller_city AS city, reseller_state AS state,
       reseller_country AS country
FROM ${core.tidy_reseller_lines}
WHERE reseller_key IS NOT NULL OR staged.reseller_name IS NOT NULL
ORDER BY ta_insert_dt, sales_order_number, reseller_name, reseller_business_type,
         city, state, country
