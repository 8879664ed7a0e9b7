WITH items AS (
    SELECT employee_id, sales_territory_region AS region, sales_territory_country AS country,
           trim(unnest(string_split(staged.assigned_sales_territory, ',')), ' ') AS item
    FROM ${core.tidy_reseller_lines}
    WHERE staged.employee_id IS NOT NULL AND employee_id <> 'N/A'
), territories AS (
    SELECT sales_territory_region AS region, sales_territory_country AS country
    FROM ${core.tidy_reseller_lines}
    WHERE sales_territory_key IS NOT NULL
)
SELECT employee_id AS employee_business_id, region, country,
       min('EMP_TERR|' || employee_id || '|' || item) AS source_id
FROM items SEMI JOIN territories USING (region, country)
WHERE item <> ''
GROUP BY ALL
