WITH actuals AS (
    SELECT employee_id, date_trunc('month', sales_order_date)::DATE AS month_start,
           sum(total_sales) AS sold
    FROM ${core.kept_reseller_lines} GROUP BY ALL
), targets AS (
    SELECT employee_id, date_trunc('month', target_date)::DATE AS month_start,
           max(target)::DECIMAL(38, 4) AS target
    FROM ${core.tidy_reseller_lines}
    WHERE target_date IS NOT NULL AND target IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT employee_id, month_start, coalesce(sold, 0) AS actual, target,
           actual - target AS variance, actual::DOUBLE / nullif(target, 0)::DOUBLE AS attainment
    FROM actuals FULL JOIN targets USING (employee_id, month_start)
)
SELECT *, if(target IS NULL, NULL, rank() OVER (PARTITION BY month_start ORDER BY variance DESC))
              ::INTEGER AS variance_rank
FROM months
