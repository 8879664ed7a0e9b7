SELECT date_trunc('month', sales_dt)::DATE AS sales_month, channel, country, count(*) AS sale_count,
       sum(coalesce(sales_amount, 0)) AS sales, sum(coalesce(cost, 0)) AS cost,
       sum(coalesce(sales_amount, 0) - coalesce(cost, 0)) AS profit
FROM ${runs.delivered_sales}
GROUP BY ALL
