-- The readable online rows as a typed `sale`, with whether their delivery is refused.
SELECT delivery_dt,
       bool_or(flaw IS NOT NULL) OVER (PARTITION BY delivery_dt) AS refused,
       {
           online_sales_key: v.key,
           sales_amount: v.amount,
           sales_order_number: nullif(salesordernumber, ''),
           full_date: v.sold,
           customer_label: nullif(customerlabel, ''),
           quarter_label: nullif(quatter, ''),
           birth_date: v.born,
           gender: nullif(gender, ''),
           education: nullif(education, ''),
           occupation: nullif(occupation, ''),
           status_store: nullif(statusstore, ''),
           entity_key: v.store,
           parent_entity_label: nullif(parententitylabel, ''),
           entity_description: nullif(entitydescription, ''),
           entity_type: nullif(entitytype, ''),
           status_entity: nullif(statusentity, ''),
           geography_type: nullif(geographytype, ''),
           continent_name: nullif(continentname, ''),
           city_name: nullif(cityname, ''),
           state_province_name: nullif(stateprovincename, ''),
           region_country_name: nullif(regioncountryname, ''),
           product_description: nullif(productdescription, ''),
           manufacturer: nullif(manufacturer, ''),
           brand_name: nullif(brandname, ''),
           class_name: nullif(classname, ''),
           style_name: nullif(stylename, ''),
           size_txt: nullif(size, ''),
           weight_num: v.weight,
           stock_type_name: nullif(stocktypename, ''),
           unit_cost: v.cost,
           unit_price: v.price,
           status_product: nullif(statusproduct, ''),
           product_subcategory_label: nullif(productsubcategorylabel, ''),
           product_subcategory_description: nullif(productsubcategorydescription, ''),
           product_category_description: nullif(productcategorydescription, ''),
           customer_name: nullif(customer_name, ''),
           europe_season: nullif(europeseason, ''),
           north_america_season: nullif(northamericaseason, ''),
           asia_season: nullif(asiaseason, ''),
           yearly_income: v.income,
           total_children: v.children,
           number_children_at_home: v.at_home,
           house_owner_flag: nullif(houseownerflag, ''),
           number_cars_owned: v.cars,
           date_first_purchase: v.since
       } AS sale
FROM ${staging.judged_online_rows}
WHERE NOT keyless
QUALIFY flaw IS NULL
