-- Unstated: product_surr_id
WITH source AS (
    SELECT p.*,
           coalesce(c.product_subcategory_description, 'n.a.') AS product_subcategory_description,
           coalesce(c.product_category_description, 'n.a.') AS product_category_description
    FROM ${core.core_products_load} p
    LEFT JOIN ${core.core_product_subcategories_load} c USING (product_subcategory_label)
)
SELECT coalesce(d.product_surr_id, 0) AS old_id, s.*,
       coalesce(d.insert_dt, TIMESTAMP '2025-01-15') AS insert_dt,
       TIMESTAMP '2025-01-15' AS update_dt
FROM source s LEFT JOIN dim_products d USING (source_id)
UNION ALL BY NAME
SELECT product_surr_id AS old_id,
       * EXCLUDE (product_surr_id, product_3nf_id, source_system, source_entity)
FROM dim_products ANTI JOIN source USING (source_id)
