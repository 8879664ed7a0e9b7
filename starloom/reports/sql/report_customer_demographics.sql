WITH counted AS (
    SELECT s.*, customer_label, unnest(['as_sold', 'current']) AS basis,
           unnest([c.occupation, newest.occupation]) AS job,
           unnest([c.education, newest.education]) AS schooling
    FROM ${reports.priced_sales} s
    JOIN core_customers c ON c.customer_surr_id = customer_3nf_id
    JOIN ${reports.newest_customers} newest USING (customer_label)
    WHERE customer_3nf_id <> -1
)
SELECT basis, coalesce(job, 'n.a.') AS occupation, coalesce(schooling, 'n.a.') AS education,
       count(DISTINCT customer_label) AS customers, count(*) AS sale_count,
       sum(sales) AS sales, sum(cost) AS cost, sum(profit) AS profit
FROM counted
GROUP BY ALL
