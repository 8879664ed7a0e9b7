WITH dated AS (
    SELECT *, date_trunc('month', order_dt)::DATE AS month_start
    FROM ${reports.priced_sales} WHERE order_dt <> DATE '1900-01-01'
), calendar AS (
    SELECT source_system,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated GROUP BY source_system
), months AS (
    SELECT source_system, month_start, count(sales) AS sale_count, coalesce(sum(sales), 0) AS sales,
           coalesce(sum(cost), 0) AS cost, coalesce(sum(profit), 0) AS profit
    FROM calendar LEFT JOIN dated USING (source_system, month_start)
    GROUP BY ALL
)
SELECT m.*,
       sum(m.sales) OVER (PARTITION BY m.source_system, year(m.month_start) ORDER BY m.month_start)
           AS ytd_sales,
       p.sales AS prior_year_sales, m.sales::DOUBLE / nullif(p.sales, 0)::DOUBLE - 1 AS growth
FROM months m
LEFT JOIN months p
    ON p.source_system = m.source_system AND p.month_start + INTERVAL 1 YEAR = m.month_start
