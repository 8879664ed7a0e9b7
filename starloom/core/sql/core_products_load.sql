-- Unstated: product_surr_id
(
    SELECT DISTINCT ON (product_description)
           'CT_PROD|' || product_description AS source_id, product_description, manufacturer,
           brand_name, class_name, style_name, size_txt AS size, weight_num AS weight,
           stock_type_name AS stock_type, status_product, product_subcategory_label
    FROM ${core.tidy_online_sales}
    WHERE staged.product_description IS NOT NULL
    ORDER BY ta_insert_dt, online_sales_key
)
UNION ALL
(
    SELECT DISTINCT ON (product_key)
           'AW_PROD|' || coalesce(product_key::TEXT, 'n.a.'), product_name, 'n.a.',
           'n.a.', 'n.a.', 'n.a.', 'n.a.', NULL, 'n.a.', 'n.a.', 'n.a.'
    FROM ${core.tidy_reseller_lines}
    WHERE product_key IS NOT NULL OR staged.product_name IS NOT NULL
    ORDER BY ta_insert_dt, sales_order_number, product_name
)
