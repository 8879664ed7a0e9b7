SELECT product_description, manufacturer, brand_name, class_name, status_product,
       product_subcategory_label, product_category_description, unit_cost, unit_price,
       full_date AS last_sale_dt
FROM ${core.tidy_online_sales}
WHERE staged.product_description IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_description ORDER BY full_date DESC, online_sales_key DESC
) = 1
