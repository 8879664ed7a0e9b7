SELECT c.customer_surr_id, c.customer_label, if(c.is_active = 'Y', 'pending', 'lost') AS status,
       count(*) AS sale_count, sum(coalesce(sales_amount, 0)) AS sales,
       c.customer_label IN (SELECT customer_label FROM dim_customers) AS label_in_star
FROM core_customers c JOIN core_sales s ON s.customer_3nf_id = c.customer_surr_id
WHERE c.customer_surr_id <> -1
  AND c.customer_surr_id NOT IN (SELECT customer_3nf_id FROM dim_customers)
GROUP BY c.customer_surr_id, c.customer_label, c.is_active
