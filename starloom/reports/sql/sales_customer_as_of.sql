SELECT sales_order_id, loaded.customer_label, loaded.customer_surr_id AS loaded_id,
       coalesce(v.customer_surr_id, -1) AS as_of_id, v.occupation, v.yearly_income,
       as_of_id <> loaded_id AS changed
FROM core_sales
JOIN core_customers loaded ON loaded.customer_surr_id = customer_3nf_id
LEFT JOIN core_customers v
    ON v.customer_label = loaded.customer_label AND order_dt BETWEEN v.start_dt AND v.end_dt
WHERE customer_3nf_id <> -1
QUALIFY row_number() OVER (
    PARTITION BY sales_surr_id ORDER BY v.start_dt DESC, v.customer_surr_id DESC
) = 1
