WITH dated AS (
    SELECT *, date_trunc('month', order_dt)::DATE AS month
    FROM ${reports.located_sales} WHERE order_dt <> DATE '1900-01-01'
), history AS (
    SELECT month, row_number() OVER (ORDER BY month) - 1 AS x
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
          FROM dated)
), points AS (
    SELECT source_system, country, month, x, coalesce(sum(sales), 0)::DOUBLE AS y
    FROM (SELECT DISTINCT source_system, country FROM dated)
    JOIN history ON true
    LEFT JOIN dated USING (source_system, country, month)
    GROUP BY ALL
), lines AS (
    SELECT source_system, country, if(count(*) = 1, 0, regr_slope(y, x)) AS slope,
           avg(y) AS mean_y, max(x) - avg(x) AS past_middle, max(month) AS last_month,
           unnest([1, 2, 3]) AS ahead
    FROM points GROUP BY source_system, country
)
SELECT source_system, country, (last_month + to_months(ahead))::DATE AS month_start, slope,
       mean_y + slope * (past_middle + ahead) AS forecast
FROM lines
