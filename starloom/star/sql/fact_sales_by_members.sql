SELECT coalesce(g.country, 'n.a.') AS country, coalesce(p.class_name, 'n.a.') AS class_name,
       coalesce(c.occupation, 'n.a.') AS occupation, count(*) AS sale_count,
       sum(coalesce(sales_amount, 0)) AS sales, sum(coalesce(cost, 0)) AS cost,
       sum(profit) AS profit
FROM ${star.sales_facts}
LEFT JOIN dim_geography g USING (geography_surr_id)
LEFT JOIN dim_products p USING (product_surr_id)
LEFT JOIN dim_customers c USING (customer_surr_id)
GROUP BY ALL
