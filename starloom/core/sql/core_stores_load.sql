-- Unstated: store_surr_id
SELECT DISTINCT ON (entity_key)
       'CT|' || entity_key AS store_key, status_store AS store_status,
       parent_entity_label AS store_parent_entity, entity_description, entity_type,
       status_entity AS entity_status, 'STORE|' || entity_key AS source_id
FROM ${core.tidy_online_sales}
WHERE entity_key IS NOT NULL
ORDER BY ta_insert_dt, online_sales_key
