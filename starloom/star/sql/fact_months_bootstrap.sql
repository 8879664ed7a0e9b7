WITH days AS (
    SELECT *, date_trunc('month', full_date)::DATE AS month
    FROM ${core.staged_dates} WHERE full_date <> DATE '1900-01-01'
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM days
)
SELECT month_start, 'fct_sales_orders_' || strftime(month_start, '%Y%m') AS partition_name,
       count(DISTINCT full_date) AS date_count, coalesce(bool_or(is_sale), false) AS has_sales
FROM months LEFT JOIN days ON month = month_start
GROUP BY month_start
