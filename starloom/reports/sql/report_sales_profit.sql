SELECT coalesce(year(order_dt), 1900)::INTEGER AS sales_year,
       coalesce('Q' || quarter(nullif(order_dt, DATE '1900-01-01')), 'n.a.') AS quarter,
       country, coalesce(category, 'n.a.') AS category,
       count(*) AS sale_count, sum(sales) AS sales, sum(cost) AS cost, sum(profit) AS profit
FROM ${reports.located_sales} LEFT JOIN ${reports.product_members} USING (product_3nf_id)
GROUP BY ALL
