WITH seasons AS (
    SELECT *, unnest(['europe', 'north_america', 'asia']) AS calendar_name,
           unnest([europe_season, north_america_season, asia_season]) AS season
    FROM ${core.tidy_online_sales} WHERE full_date IS NOT NULL
)
SELECT calendar_name, season, product_category_description AS category, count(*) AS sale_count,
       count(DISTINCT full_date) AS selling_days, sum(coalesce(sales_amount, 0)) AS sales,
       sum(coalesce(unit_cost, 0)) AS cost,
       sum(coalesce(sales_amount, 0) - coalesce(unit_cost, 0)) AS profit
FROM seasons
GROUP BY ALL
