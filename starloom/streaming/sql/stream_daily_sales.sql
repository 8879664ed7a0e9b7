SELECT full_date AS sales_dt, coalesce(trim(region_country_name, ' '), 'n.a.') AS country,
       count(*) AS sale_count, sum(coalesce(sales_amount, 0)) AS sales,
       sum(coalesce(unit_cost, 0)) AS cost,
       sum(coalesce(sales_amount, 0) - coalesce(unit_cost, 0)) AS profit,
       count(*) FILTER (delivery_dt - full_date > 35) AS late_count
FROM ${streaming.streamed_online_sales}
WHERE full_date IS NOT NULL
GROUP BY ALL
