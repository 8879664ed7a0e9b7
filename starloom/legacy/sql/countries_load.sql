WITH mentions AS (
    SELECT sales_territory_country AS country_name, sales_territory_group AS continent_name
    FROM ${core.tidy_reseller_lines}
    WHERE coalesce(staged.sales_territory_country, staged.sales_territory_group) IS NOT NULL
    UNION ALL
    SELECT region_country_name, continent_name
    FROM ${core.tidy_online_sales}
    WHERE coalesce(staged.region_country_name, staged.continent_name) IS NOT NULL
), spellings AS (
    SELECT upper(replace(country_name, 'ß', 'SS')) AS country_nk, *, count(*) AS n
    FROM mentions GROUP BY ALL
)
SELECT DISTINCT ON (country_nk) country_nk, country_name, continent_name
FROM spellings
ORDER BY n DESC, country_name, continent_name
