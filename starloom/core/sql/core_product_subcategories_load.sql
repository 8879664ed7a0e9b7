-- Unstated: product_subcategory_surr_id
SELECT DISTINCT ON (product_subcategory_label)
       product_subcategory_label, product_subcategory_description, product_category_description,
       'SUBCAT|' || product_subcategory_label AS source_id
FROM ${core.tidy_online_sales}
WHERE product_subcategory_label <> 'n.a.'
ORDER BY ta_insert_dt, online_sales_key
