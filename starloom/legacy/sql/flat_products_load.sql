(
    SELECT DISTINCT ON (product_key)
           'AW|' || coalesce(product_key::TEXT, 'n.a.') AS product_nk, product_key, product_name
    FROM ${core.tidy_reseller_lines}
    WHERE product_key IS NOT NULL OR staged.product_name IS NOT NULL
    ORDER BY ta_insert_dt, sales_order_number, product_name
)
UNION ALL BY NAME
(
    SELECT DISTINCT ON (product_description)
           'CT|' || product_description AS product_nk, product_description, manufacturer,
           brand_name, class_name, style_name, size_txt, weight_num, unit_cost, unit_price,
           status_product, COLUMNS('^product_(sub)?category')
    FROM ${core.tidy_online_sales}
    ORDER BY ta_insert_dt, online_sales_key
)
