WITH members (table_name, id, source_id) AS (
    SELECT 'core_customers', customer_surr_id, source_id FROM core_customers
    UNION ALL SELECT 'dim_customers', customer_surr_id, source_id FROM dim_customers
    UNION ALL SELECT 'dim_products', product_surr_id, source_id FROM dim_products
    UNION ALL SELECT 'dim_resellers', reseller_surr_id, source_id FROM dim_resellers
    UNION ALL SELECT 'dim_geography', geography_surr_id, source_id FROM dim_geography
    UNION ALL SELECT 'dim_employees', employee_surr_id, source_id FROM dim_employees
    UNION ALL SELECT 'dim_stores', store_surr_id, source_id FROM dim_stores
), names AS (
    SELECT unnest(['core_customers', 'dim_customers', 'dim_products', 'dim_resellers',
                   'dim_geography', 'dim_employees', 'dim_stores']) AS table_name
)
SELECT table_name, (count(*) FILTER (id = -1) = 0)::INTEGER AS inserted,
       count(id) + inserted AS row_count,
       if(inserted = 1, '-1', max(source_id) FILTER (id = -1)) AS source_id
FROM names LEFT JOIN members USING (table_name)
GROUP BY table_name
