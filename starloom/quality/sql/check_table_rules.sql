-- The exports fill every required column and never repeat a surrogate key.
WITH stored AS (
    SELECT 'core_customers' AS table_name, * FROM core_customers
    UNION ALL BY NAME SELECT 'core_sales' AS table_name, * FROM core_sales
    UNION ALL BY NAME SELECT 'dim_customers' AS table_name, * FROM dim_customers
    UNION ALL BY NAME SELECT 'dim_products' AS table_name, * FROM dim_products
    UNION ALL BY NAME SELECT 'dim_resellers' AS table_name, * FROM dim_resellers
    UNION ALL BY NAME SELECT 'dim_geography' AS table_name, * FROM dim_geography
    UNION ALL BY NAME SELECT 'dim_employees' AS table_name, * FROM dim_employees
    UNION ALL BY NAME SELECT 'dim_stores' AS table_name, * FROM dim_stores
    UNION ALL BY NAME SELECT 'dim_dates' AS table_name, * EXCLUDE (season_3nf_id) FROM dim_dates
    UNION ALL BY NAME SELECT 'fct_sales_orders' AS table_name, * FROM fct_sales_orders
), cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::TEXT, coalesce(is_active, 'Y') AS current FROM stored)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (table_name, current))))
), findings (table_name, rule, column_name) AS (
    SELECT table_name, 'width', column_name
    FROM cells
    WHERE length(rtrim(text, ' ')) > CASE
        WHEN column_name IN ('house_owner_flag', 'quarter') THEN 10
        WHEN column_name IN ('geography_type', 'employee_business_id', 'store_status',
                             'entity_type', 'entity_status', 'size', 'stock_type', 'status_product',
                             'gender', 'source_system', 'source_entity') THEN 50
        WHEN column_name IN ('city', 'state', 'country', 'title', 'reseller_business_type',
                             'store_key', 'manufacturer', 'brand_name', 'class_name', 'style_name',
                             'education', 'occupation') THEN 100
        WHEN column_name = 'product_description' THEN 255
        WHEN column_name <> 'is_active' THEN 200
    END
    UNION ALL
    SELECT table_name, 'flag', column_name
    FROM cells WHERE column_name = 'is_active' AND text NOT IN ('Y', 'N')
    UNION ALL
    SELECT table_name, 'unique', column_name
    FROM cells WHERE table_name LIKE 'dim%' AND column_name LIKE '%3nf_id' AND current = 'Y'
    QUALIFY row_number() OVER (PARTITION BY table_name, text) > 1
    UNION ALL
    SELECT 'core_sales', 'link', 'customer_3nf_id'
    FROM core_sales ANTI JOIN core_customers ON customer_3nf_id = customer_surr_id
    WHERE customer_3nf_id IS NOT NULL
    UNION ALL
    SELECT 'dim_resellers', 'link', 'geography_surr_id'
    FROM dim_resellers ANTI JOIN dim_geography USING (geography_surr_id)
    UNION ALL
    SELECT 'fct_sales_orders', 'link', 'date_surr_id'
    FROM fct_sales_orders ANTI JOIN dim_dates USING (date_surr_id)
    UNION ALL
    SELECT 'fct_sales_orders', 'link', 'customer_surr_id'
    FROM fct_sales_orders ANTI JOIN dim_customers USING (customer_surr_id)
    UNION ALL
    SELECT 'fct_sales_orders', 'link', 'product_surr_id'
    FROM fct_sales_orders ANTI JOIN dim_products USING (product_surr_id)
    UNION ALL
    SELECT 'fct_sales_orders', 'link', 'employee_surr_id'
    FROM fct_sales_orders ANTI JOIN dim_employees USING (employee_surr_id)
    UNION ALL
    SELECT 'fct_sales_orders', 'link', 'geography_surr_id'
    FROM fct_sales_orders ANTI JOIN dim_geography USING (geography_surr_id)
    UNION ALL
    SELECT 'fct_sales_orders', 'link', 'reseller_surr_id'
    FROM fct_sales_orders ANTI JOIN dim_resellers USING (reseller_surr_id)
    UNION ALL
    SELECT 'fct_sales_orders', 'link', 'store_surr_id'
    FROM fct_sales_orders ANTI JOIN dim_stores USING (store_surr_id)
)
SELECT *, count(*) AS violations FROM findings GROUP BY ALL
