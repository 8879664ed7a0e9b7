WITH lines AS (
    SELECT 'reseller' AS channel, sales_order_date AS day,
           concat_ws('|', 'AW', sales_order_number, day, coalesce(product_key::TEXT, 'n.a.')) AS id
    FROM ${core.tidy_reseller_lines}
    UNION ALL
    SELECT 'online', full_date,
           if(full_date IS NULL, NULL, concat_ws('|', 'CT', sales_order_number, online_sales_key))
    FROM ${core.tidy_online_sales}
)
SELECT channel, date_trunc('month', coalesce(day, DATE '1900-01-01'))::DATE AS sales_month,
       count(*) AS staged_rows, count(*) - count(day) AS undated_rows,
       count(id) - count(DISTINCT id) AS collapsed_rows,
       count(DISTINCT sales_order_id) AS loaded_sales,
       count(DISTINCT id) - count(DISTINCT sales_order_id) AS pending_sales
FROM lines LEFT JOIN (SELECT DISTINCT sales_order_id FROM core_sales) ON id = sales_order_id
GROUP BY ALL
