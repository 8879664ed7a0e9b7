WITH mentions (country, state, city, kind) AS (
    SELECT region_country_name, state_province_name, city_name, geography_type
    FROM ${core.tidy_online_sales}
    UNION ALL
    SELECT reseller_country, reseller_state, reseller_city, 'City' FROM ${core.tidy_reseller_lines}
), spellings AS (
    SELECT upper(replace(concat_ws('|', country, state, city, kind), 'ß', 'SS')) AS geography_nk,
           *, count(*) AS n
    FROM mentions GROUP BY ALL
)
SELECT DISTINCT ON (geography_nk)
       geography_nk, country_nk, state AS state_province_name, city AS city_name,
       kind AS geography_type_name
FROM spellings LEFT JOIN ${legacy.countries_load} ON country_nk = upper(replace(country, 'ß', 'SS'))
ORDER BY n DESC, country, state, city, kind
