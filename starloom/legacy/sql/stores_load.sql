SELECT DISTINCT ON (entity_key)
       'CT|' || entity_key AS store_nk, entity_key, parent_entity_label, entity_description,
       entity_type, status_store, status_entity,
       upper(replace(
           concat_ws('|', region_country_name, state_province_name, city_name, geography_type),
           'ß', 'SS'
       )) AS geography_nk
FROM ${core.tidy_online_sales}
WHERE entity_key IS NOT NULL
ORDER BY ta_insert_dt, online_sales_key
