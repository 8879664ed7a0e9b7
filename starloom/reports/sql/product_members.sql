-- One product per core id.
SELECT DISTINCT ON (product_3nf_id)
       product_3nf_id, product_description, product_category_description AS category
FROM dim_products
ORDER BY product_surr_id DESC
