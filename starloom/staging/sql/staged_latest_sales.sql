WITH sales AS (
    SELECT 'reseller' AS feed, sales_order_date AS sale_dt, sales_order_number AS order_number,
           total_sales AS amount
    FROM staged_reseller
    UNION ALL
    SELECT 'online', full_date, sales_order_number, sales_amount FROM staged_online
)
SELECT feed,
       (row_number() OVER (PARTITION BY feed ORDER BY sale_dt DESC, order_number, amount))::INTEGER
           AS row_no,
       sale_dt, order_number, amount
FROM sales
QUALIFY row_no <= 10
