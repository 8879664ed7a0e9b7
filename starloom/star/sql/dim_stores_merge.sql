-- Unstated: store_surr_id
SELECT coalesce(d.store_surr_id, 0) AS old_id, source_id,
       coalesce(s.store_key, d.store_key) AS store_key,
       coalesce(s.store_status, d.store_status) AS store_status,
       coalesce(s.store_parent_entity, d.store_parent_entity) AS store_parent_entity,
       coalesce(s.entity_description, d.entity_description) AS entity_description,
       coalesce(s.entity_type, d.entity_type) AS entity_type,
       coalesce(s.entity_status, d.entity_status) AS entity_status,
       coalesce(d.insert_dt, TIMESTAMP '2025-01-15') AS insert_dt,
       if(s.source_id IS NULL, d.update_dt, TIMESTAMP '2025-01-15') AS update_dt
FROM dim_stores d FULL JOIN ${core.core_stores_load} s USING (source_id)
