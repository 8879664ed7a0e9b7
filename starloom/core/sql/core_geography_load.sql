-- Unstated: geography_surr_id
WITH places AS (
    SELECT city_name AS city, state_province_name AS state, region_country_name AS country,
           geography_type, 'SA_CT' AS source_system, NULL::BIGINT AS territory
    FROM ${core.tidy_online_sales}
    UNION
    SELECT reseller_city, reseller_state, reseller_country, 'City', 'SA_AW', NULL
    FROM ${core.tidy_reseller_lines}
    UNION
    SELECT 'n.a.', sales_territory_region, sales_territory_country, 'SalesTerritory', 'SA_AW',
           sales_territory_key
    FROM ${core.tidy_reseller_lines}
    WHERE sales_territory_key IS NOT NULL
)
SELECT city, state, country, geography_type, source_system,
       coalesce('TERR|' || territory || '|' || country || '|' || state,
                concat_ws('|', country, state, city, geography_type)) AS source_id
FROM places
WHERE (city, state, country, geography_type) <> ('n.a.', 'n.a.', 'n.a.', 'n.a.')
QUALIFY row_number() OVER (
    PARTITION BY city, state, country, geography_type ORDER BY source_system, source_id
) = 1
