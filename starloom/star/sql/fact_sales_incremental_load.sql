WITH loaded AS (SELECT *, insert_dt < TIMESTAMP '2021-07-01' AS early FROM ${star.sales_facts})
SELECT sales_month, count(*) FILTER (early) AS rows_before,
       count(*) FILTER (NOT early) AS rows_appended, sum(profit) AS profit,
       count(*) FILTER (product_surr_id = -1) AS unknown_products
FROM loaded
GROUP BY ALL
