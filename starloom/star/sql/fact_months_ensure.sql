WITH sales AS (
    SELECT date_trunc('month', order_dt)::DATE AS month
    FROM core_sales WHERE order_dt <> DATE '1900-01-01'
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM sales
)
SELECT month_start, (month_start + INTERVAL 1 MONTH)::DATE AS month_end,
       'fct_sales_orders_' || strftime(month_start, '%Y%m') AS partition_name,
       count(month) AS sale_count
FROM months LEFT JOIN sales ON month = month_start
GROUP BY month_start
