WITH sold AS (
    SELECT *, year(order_dt)::INTEGER AS sales_year,
           count(*) OVER (PARTITION BY year(order_dt), reseller_3nf_id, employee_3nf_id) AS handled
    FROM ${reports.priced_sales} WHERE order_dt IS NOT NULL AND reseller_3nf_id <> -1
), resellers AS (
    SELECT DISTINCT ON (reseller_3nf_id)
           reseller_3nf_id, reseller_name, reseller_business_type,
           coalesce(country, 'n.a.') AS country
    FROM dim_resellers LEFT JOIN dim_geography USING (geography_surr_id)
    ORDER BY reseller_surr_id DESC
), totals AS (
    SELECT sales_year, resellers.*, count(*) AS sale_count, sum(sales) AS sales, sum(cost) AS cost,
           sum(profit) AS profit, sum(coalesce(quantity, 0))::BIGINT AS units,
           first(employee_3nf_id ORDER BY handled DESC, employee_3nf_id) AS main_id
    FROM sold JOIN resellers USING (reseller_3nf_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (main_id),
       (SELECT coalesce(arg_max(name, employee_surr_id), 'n.a.') FROM dim_employees
        WHERE employee_3nf_id = main_id) AS main_employee,
       (rank() OVER (PARTITION BY sales_year, country ORDER BY profit DESC))::INTEGER
           AS country_rank
FROM totals
