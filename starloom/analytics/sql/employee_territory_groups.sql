WITH RECURSIVE items AS (
    SELECT trim(employee_id, ' ') AS employee_id,
           unnest(string_split(coalesce(assigned_sales_territory, ''), ',')) AS item
    FROM staged_reseller WHERE employee_id IS NOT NULL
), pairs AS (
    SELECT DISTINCT employee_id, nullif(trim(item, ' '), '') AS territory FROM items
), reach (employee_id, other) AS (
    SELECT employee_id, employee_id FROM pairs
    UNION
    SELECT reach.employee_id, b.employee_id
    FROM reach JOIN pairs a ON a.employee_id = other JOIN pairs b USING (territory)
)
SELECT reach.employee_id, min(other) AS group_id,
       count(territory) FILTER (other = reach.employee_id) AS territory_count,
       count(DISTINCT other) AS group_employees, count(DISTINCT territory) AS group_territories
FROM reach JOIN pairs ON pairs.employee_id = other
GROUP BY ALL
