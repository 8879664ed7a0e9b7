-- Unstated: product_category_surr_id
SELECT DISTINCT product_category_description, 'CAT|' || product_category_description AS source_id
FROM ${core.tidy_online_sales}
WHERE product_category_description <> 'n.a.'
