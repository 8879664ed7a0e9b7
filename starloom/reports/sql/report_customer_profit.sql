WITH totals AS (
    SELECT customer_label, newest.customer_name, count(*) AS sale_count, sum(sales) AS sales,
           sum(cost) AS cost, sum(profit) AS profit,
           count(DISTINCT customer_3nf_id) AS versions_used,
           min(order_dt) AS first_sale_dt, max(order_dt) AS last_sale_dt
    FROM ${reports.priced_sales}
    JOIN core_customers c ON c.customer_surr_id = customer_3nf_id
    JOIN ${reports.newest_customers} newest USING (customer_label)
    WHERE customer_3nf_id <> -1
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY profit DESC) AS profit_rank FROM totals
