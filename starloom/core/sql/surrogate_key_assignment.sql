WITH sales AS (
    SELECT concat_ws('|', 'CT', sales_order_number, online_sales_key) AS sales_order_id,
           date_trunc('month', full_date)::DATE AS sales_month
    FROM ${core.tidy_online_sales}
    WHERE full_date IS NOT NULL
)
SELECT *, (SELECT greatest(max(sales_surr_id), 0) FROM core_sales)
          + row_number() OVER (ORDER BY sales_month, sales_order_id) AS sales_surr_id
FROM sales ANTI JOIN core_sales USING (sales_order_id)
