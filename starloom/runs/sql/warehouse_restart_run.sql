SELECT date_trunc('month', order_dt)::DATE AS sales_month,
       if(sales_order_id LIKE 'AW%', 'reseller', 'online') AS channel,
       count(*) AS sale_count, count(*) AS id_count,
       sum(coalesce(sales_amount, 0)) AS sales, sum(coalesce(cost, 0)) AS cost,
       sum(coalesce(sales_amount, 0) - coalesce(cost, 0)) AS profit
FROM ${core.staged_sales}
GROUP BY ALL
