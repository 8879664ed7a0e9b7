WITH described (entity, business_key, description) AS (
    SELECT 'employee', employee_id, [salesperson_fullname, salesperson_title, email_address]
    FROM ${core.tidy_reseller_lines} WHERE staged.employee_id IS NOT NULL
    UNION ALL
    SELECT 'reseller', reseller_key::TEXT,
           [reseller_name, reseller_business_type, reseller_city, reseller_state, reseller_country]
    FROM ${core.tidy_reseller_lines} WHERE reseller_key IS NOT NULL
    UNION ALL
    SELECT 'store', entity_key::TEXT,
           [status_store, parent_entity_label, entity_description, entity_type, status_entity]
    FROM ${core.tidy_online_sales} WHERE entity_key IS NOT NULL
    UNION ALL
    SELECT 'subcategory', product_subcategory_label,
           [product_subcategory_description, product_category_description]
    FROM ${core.tidy_online_sales} WHERE staged.product_subcategory_label IS NOT NULL
)
SELECT entity, business_key, count(*) AS variants, sum(n)::BIGINT AS row_count,
       max(n) AS top_variant_rows
FROM (SELECT *, count(*) AS n FROM described GROUP BY ALL)
GROUP BY ALL
HAVING variants > 1
