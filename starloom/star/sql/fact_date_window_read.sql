SELECT sales_dt, count(*) AS sale_count, sum(coalesce(sales_amount, 0)) AS sales,
       sum(coalesce(cost, 0)) AS cost, sum(profit) AS profit
FROM ${star.sales_facts}
WHERE sales_dt BETWEEN DATE '2021-03-15' AND DATE '2021-06-14'
GROUP BY ALL
