WITH sizes (entity, row_count, default_rows) AS (
    SELECT 'seasons', count(*), 1 FROM ${core.core_seasons_load}
    UNION ALL SELECT 'dates', count(*), 1 FROM ${core.core_dates_load}
    UNION ALL SELECT 'geography', count(*), 1 FROM ${core.core_geography_load}
    UNION ALL SELECT 'product_categories', count(*), 1 FROM ${core.core_product_categories_load}
    UNION ALL SELECT 'product_subcategories', count(*), 1
              FROM ${core.core_product_subcategories_load}
    UNION ALL SELECT 'products', count(*), 1 FROM ${core.core_products_load}
    UNION ALL SELECT 'employees', count(*), 1 FROM ${core.core_employees_load}
    UNION ALL SELECT 'employee_territory', count(*), 0 FROM ${core.core_employee_territory_load}
    UNION ALL SELECT 'resellers', count(*), 1 FROM ${core.core_resellers_load}
    UNION ALL SELECT 'stores', count(*), 1 FROM ${core.core_stores_load}
    UNION ALL SELECT 'customers_scd2', count(DISTINCT nullif(trim(customer_label, ' '), 'N/A')), 1
              FROM staged_online
    UNION ALL SELECT 'sales_orders', count(*), 0 FROM ${core.staged_sales}
    UNION ALL SELECT 'targets', count(*), 0 FROM ${core.core_targets_load}
)
SELECT entity, row_count, default_rows::BIGINT AS default_rows, 0::BIGINT AS rerun_rows FROM sizes
