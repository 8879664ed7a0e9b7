WITH links AS (
    SELECT source_system, sales_amount, replace(link, '_3nf_id', '') AS link_name,
           nullif(id, -1) AS id
    FROM core_sales UNPIVOT INCLUDE NULLS (id FOR link IN (COLUMNS('_3nf_id$')))
), members (link_name, id) AS (
    SELECT 'customer', customer_3nf_id FROM dim_customers
    UNION SELECT 'product', product_3nf_id FROM dim_products
    UNION SELECT 'employee', employee_3nf_id FROM dim_employees
    UNION SELECT 'geography', geography_3nf_id FROM dim_geography
    UNION SELECT 'reseller', reseller_3nf_id FROM dim_resellers
    UNION SELECT 'store', store_3nf_id FROM dim_stores
)
SELECT source_system, link_name, count(*) - count(l.id) AS default_rows,
       count(m.id) AS resolved_rows, count(l.id) - count(m.id) AS orphan_rows,
       count(DISTINCT l.id) FILTER (m.id IS NULL) AS orphan_ids,
       coalesce(sum(sales_amount) FILTER (l.id IS NOT NULL AND m.id IS NULL), 0) AS orphan_amount
FROM links l LEFT JOIN members m USING (link_name, id)
GROUP BY ALL
