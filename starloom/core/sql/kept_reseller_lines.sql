-- One reseller line per order, date and product.
SELECT *
FROM ${core.tidy_reseller_lines}
QUALIFY row_number() OVER (
    PARTITION BY sales_order_number, sales_order_date, product_key ORDER BY ta_insert_dt, staged
) = 1
