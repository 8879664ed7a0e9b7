SELECT sales_month, (rows_before > 0)::BIGINT + (rows_appended > 0)::BIGINT AS loads_before,
       1::BIGINT AS loads_after, rows_before + rows_appended AS sale_count, profit
FROM ${star.fact_sales_incremental_load}
