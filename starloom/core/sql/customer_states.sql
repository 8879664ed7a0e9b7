-- The customer that each labelled online sale describes. States are compared by `state`.
WITH labelled AS (
    SELECT * REPLACE (round(yearly_income, 2)::DECIMAL(18, 2) AS yearly_income)
    FROM ${core.tidy_online_sales}
    WHERE staged.customer_label IS NOT NULL
)
SELECT customer_label, full_date, online_sales_key, ta_insert_dt, date_first_purchase,
       concat_ws('|', region_country_name, state_province_name, city_name, geography_type) AS place,
       struct_pack(
           customer_name, birth_date, gender, education, occupation, yearly_income,
           total_children := total_children::INTEGER,
           number_children_at_home := number_children_at_home::INTEGER,
           house_owner_flag := house_owner_flag,
           number_cars_owned := number_cars_owned::INTEGER
       ) AS attributes,
       (customer_name, coalesce(birth_date, DATE '1900-01-01'), gender, education, occupation,
        coalesce(yearly_income, 0), coalesce(total_children, -1),
        coalesce(number_children_at_home, -1), house_owner_flag, coalesce(number_cars_owned, -1))
           AS state
FROM labelled
