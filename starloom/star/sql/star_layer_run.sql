SELECT 'dim_' || replace(entity, '_scd2', '') AS table_name, row_count + 1 AS row_count,
       NULL::DECIMAL(38, 4) AS amount, rerun_rows
FROM ${core.core_layer_run}
WHERE entity IN ('geography', 'dates', 'products', 'resellers', 'employees', 'stores',
                 'customers_scd2')
UNION ALL
SELECT 'fct_sales_orders', count(*), coalesce(sum(sales_amount), 0), 0 FROM ${core.staged_sales}
UNION ALL
SELECT 'fct_targets', count(*), coalesce(sum(target), 0), 0 FROM ${core.core_targets_load}
