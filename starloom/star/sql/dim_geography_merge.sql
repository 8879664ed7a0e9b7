-- Unstated: geography_surr_id
SELECT coalesce(d.geography_surr_id, 0) AS old_id, city, state, country, geography_type,
       coalesce(s.source_id, d.source_id) AS source_id,
       coalesce(d.insert_dt, TIMESTAMP '2025-01-15') AS insert_dt,
       if(s.source_id IS NULL, d.update_dt, TIMESTAMP '2025-01-15') AS update_dt
FROM ${core.core_geography_load} s
FULL JOIN dim_geography d USING (city, state, country, geography_type)
