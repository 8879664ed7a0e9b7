-- The newest core version of each customer.
SELECT DISTINCT ON (customer_label) *
FROM core_customers
ORDER BY start_dt DESC, customer_surr_id DESC
