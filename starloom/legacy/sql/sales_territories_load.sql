SELECT DISTINCT ON (sales_territory_key)
       'AW|' || coalesce(sales_territory_key::TEXT, 'n.a.') AS territory_nk,
       assigned_sales_territory, sales_territory_region AS region, country_nk
FROM ${core.tidy_reseller_lines}
LEFT JOIN ${legacy.countries_load}
    ON country_nk = upper(replace(sales_territory_country, 'ß', 'SS'))
ORDER BY ta_insert_dt, sales_order_number, assigned_sales_territory, region, sales_territory_country
