WITH keys AS (
    SELECT sales_order_number, sales_order_date, product_key, reseller_key, employee_id,
           count(*) AS cnt
    FROM staged_reseller GROUP BY ALL
)
SELECT *, (dense_rank() OVER (ORDER BY cnt DESC))::INTEGER AS cnt_rank FROM keys WHERE cnt > 1
