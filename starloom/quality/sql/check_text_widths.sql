WITH widths (feed, field_name, max_width) AS (
    VALUES ('reseller', 'sales_order_number', 50), ('reseller', 'employee_id', 50),
           ('reseller', 'product_name', 255), ('reseller', 'reseller_name', 255),
           ('reseller', 'reseller_city', 100), ('reseller', 'salesperson_fullname', 255),
           ('reseller', 'email_address', 255), ('reseller', 'assigned_sales_territory', 100),
           ('online', 'salesordernumber', 50), ('online', 'customerlabel', 100),
           ('online', 'customer_name', 255), ('online', 'cityname', 100),
           ('online', 'entitydescription', 200), ('online', 'productdescription', 255),
           ('online', 'manufacturer', 100), ('online', 'productcategorydescription', 255)
), trimmed AS (
    SELECT feed, field_name, if(feed = 'online', rtrim(text, ' '), trim(text, ' ')) AS text
    FROM ${quality.feed_values}
)
SELECT feed, field_name, max_width,
       count(*) FILTER (length(text) > max_width) AS too_long_rows,
       count(DISTINCT text) FILTER (length(text) > max_width) AS too_long_values,
       coalesce(max(length(text)), 0)::INTEGER AS longest
FROM widths LEFT JOIN trimmed USING (feed, field_name)
GROUP BY ALL
