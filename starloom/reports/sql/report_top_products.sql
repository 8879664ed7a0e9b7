WITH totals AS (
    SELECT year(order_dt)::INTEGER AS sales_year, category, product_3nf_id, product_description,
           count(*) AS sale_count, sum(sales) AS sales, sum(cost) AS cost, sum(profit) AS profit
    FROM ${reports.priced_sales} JOIN ${reports.product_members} USING (product_3nf_id)
    WHERE order_dt IS NOT NULL AND product_3nf_id <> -1
    GROUP BY ALL
)
SELECT sales_year, category,
       (row_number() OVER (peers ORDER BY profit DESC, product_3nf_id))::INTEGER AS profit_rank,
       * EXCLUDE (sales_year, category),
       sales::DOUBLE / nullif(sum(sales) OVER peers, 0)::DOUBLE AS sales_share
FROM totals
WINDOW peers AS (PARTITION BY sales_year, category)
QUALIFY profit_rank <= 10
