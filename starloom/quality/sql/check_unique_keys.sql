WITH tested (table_name, key_name, keys) AS (
    SELECT 'staged_online', 'online_sales_key', list(online_sales_key::TEXT) FROM staged_online
    UNION ALL SELECT 'core_sales', 'sales_order_id', list(sales_order_id) FROM core_sales
    UNION ALL SELECT 'core_sales', 'source_id', list(source_id) FROM core_sales
    UNION ALL SELECT 'core_customers', 'customer_label', list(customer_label)
              FROM core_customers WHERE is_active = 'Y'
    UNION ALL SELECT 'dim_customers', 'customer_label', list(customer_label)
              FROM dim_customers WHERE is_active = 'Y'
    UNION ALL SELECT 'dim_products', 'source_id', list(source_id) FROM dim_products
    UNION ALL SELECT 'dim_resellers', 'source_id', list(source_id) FROM dim_resellers
    UNION ALL SELECT 'dim_employees', 'source_id', list(source_id) FROM dim_employees
    UNION ALL SELECT 'dim_stores', 'source_id', list(source_id) FROM dim_stores
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, key_name, key) AS nth
    FROM (SELECT table_name, key_name, unnest(keys) AS key FROM tested)
)
SELECT table_name, key_name, count(nth) AS row_count, count(nth) - count(key) AS null_keys,
       count(key) FILTER (nth = 2) AS repeated_keys, count(key) FILTER (nth > 1) AS extra_rows,
       null_keys + repeated_keys = 0 AS passed
FROM (SELECT table_name, key_name FROM tested) LEFT JOIN numbered USING (table_name, key_name)
GROUP BY table_name, key_name
