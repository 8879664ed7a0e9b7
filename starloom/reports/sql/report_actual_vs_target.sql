WITH actuals AS (
    SELECT date_trunc('month', sales_order_date)::DATE AS month_start, sum(total_sales) AS sold
    FROM ${core.kept_reseller_lines} GROUP BY ALL
), targets AS (
    SELECT date_trunc('month', target_date)::DATE AS month_start, sum(target) AS planned
    FROM ${core.core_targets_load} GROUP BY ALL
)
SELECT month_start, coalesce(sold, 0) AS actual, coalesce(planned, 0) AS target,
       actual - target AS variance, actual::DOUBLE / nullif(target, 0)::DOUBLE AS attainment
FROM actuals FULL JOIN targets USING (month_start)
