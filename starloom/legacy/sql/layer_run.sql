WITH sizes (entity, row_count) AS (
    SELECT 'countries', count(*) FROM ${legacy.countries_load}
    UNION ALL SELECT 'geographies', count(*) FROM ${legacy.geographies_load}
    UNION ALL SELECT 'sales_territories', count(*) FROM ${legacy.sales_territories_load}
    UNION ALL SELECT 'calendar', count(*) FROM ${legacy.calendar_load}
    UNION ALL SELECT 'products', count(*) FROM ${legacy.flat_products_load}
    UNION ALL SELECT 'employees', count(*) FROM ${legacy.employees_load}
    UNION ALL SELECT 'resellers', count(*) FROM ${legacy.resellers_load}
    UNION ALL SELECT 'stores', count(*) FROM ${legacy.stores_load}
    UNION ALL SELECT 'customers', count(DISTINCT nullif(trim(customer_label, ' '), 'N/A'))
              FROM staged_online
    UNION ALL SELECT 'sales_targets', count(*) FROM ${legacy.sales_targets_load}
    UNION ALL SELECT 'sales', count(*) FROM ${legacy.sales_load}
)
SELECT 'legacy_' || entity AS table_name, row_count, row_count AS key_count FROM sizes
