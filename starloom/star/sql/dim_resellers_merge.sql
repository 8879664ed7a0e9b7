-- Unstated: reseller_surr_id
WITH source AS (
    SELECT *, (SELECT coalesce(min(geography_surr_id), -1) FROM dim_geography g
               WHERE (g.city, g.state, g.country, g.geography_type)
                     = (r.city, r.state, r.country, 'City')) AS geography_surr_id
    FROM ${core.core_resellers_load} r
)
SELECT coalesce(d.reseller_surr_id, 0) AS old_id, source_id,
       coalesce(s.reseller_name, d.reseller_name) AS reseller_name,
       coalesce(s.reseller_business_type, d.reseller_business_type) AS reseller_business_type,
       coalesce(s.geography_surr_id, d.geography_surr_id) AS geography_surr_id,
       coalesce(d.insert_dt, TIMESTAMP '2025-01-15') AS insert_dt,
       if(s.source_id IS NULL, d.update_dt, TIMESTAMP '2025-01-15') AS update_dt
FROM dim_resellers d FULL JOIN source s USING (source_id)
