-- Each reseller row with its typed fields, whether it is keyless, and its first unreadable field.
WITH bare AS (
    SELECT *,
           regexp_replace(unit_price, '[$,]', '', 'g') AS bare_price,
           regexp_replace(total_sales, '[$,]', '', 'g') AS bare_sales,
           regexp_replace(cost, '[$,]', '', 'g') AS bare_cost,
           regexp_replace(target, '[$,]', '', 'g') AS bare_target
    FROM reseller_feed
), converted AS (
    SELECT *, {
        sales_order_date: try_cast(sales_order_date AS DATE),
        quantity: try_cast(quantity AS INTEGER),
        unit_price: try_cast(bare_price AS DECIMAL(19, 4)),
        total_sales: try_cast(bare_sales AS DECIMAL(19, 4)),
        cost: try_cast(bare_cost AS DECIMAL(19, 4)),
        product_key: try_cast(product_key AS BIGINT),
        reseller_key: try_cast(reseller_key AS BIGINT),
        sales_territory_key: try_cast(sales_territory_key AS BIGINT),
        target: try_cast(bare_target AS DECIMAL(19, 4)),
        target_date: try_cast(target_date AS DATE)
    } AS v
    FROM bare
)
SELECT converted.* EXCLUDE (bare_price, bare_sales, bare_cost, bare_target),
       coalesce(trim(sales_order_number, ' '), '') = '' OR coalesce(sales_order_date, '') = ''
           AS keyless,
       list_filter([
           ('sales_order_date', sales_order_date, sales_order_date, day,
            v.sales_order_date IS NULL),
           ('quantity', quantity, quantity, whole, v.quantity IS NULL),
           ('unit_price', unit_price, bare_price, fraction, v.unit_price IS NULL),
           ('total_sales', total_sales, bare_sales, fraction, v.total_sales IS NULL),
           ('cost', cost, bare_cost, fraction, v.cost IS NULL),
           ('product_key', product_key, product_key, whole, v.product_key IS NULL),
           ('reseller_key', reseller_key, reseller_key, whole, v.reseller_key IS NULL),
           ('sales_territory_key', sales_territory_key, sales_territory_key, whole,
            v.sales_territory_key IS NULL),
           ('target', target, bare_target, fraction, v.target IS NULL),
           ('target_date', target_date, target_date, day, v.target_date IS NULL)
       ]::STRUCT(name TEXT, raw TEXT, bare TEXT, form TEXT, failed BOOLEAN)[],
       lambda f: f.bare <> '' AND (f.failed OR NOT regexp_full_match(f.bare, f.form)))[1] AS flaw
FROM converted, ${staging.field_forms}
