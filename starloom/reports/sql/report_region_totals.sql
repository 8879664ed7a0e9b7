SELECT region_level, if(depth > 0, country, '') AS country, if(depth > 1, state, '') AS state,
       if(depth > 2, city, '') AS city,
       count(*) AS sale_count, sum(sales) AS sales, sum(cost) AS cost, sum(profit) AS profit,
       sum(profit)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS margin
FROM ${reports.located_sales},
     (VALUES ('total', 0), ('country', 1), ('state', 2), ('city', 3)) levels (region_level, depth)
GROUP BY ALL
