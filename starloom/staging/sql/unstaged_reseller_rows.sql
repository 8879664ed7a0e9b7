-- The readable reseller rows whose five-part key staging lacks.
WITH keyed AS (
    SELECT *, (line.sales_order_number, line.sales_order_date, coalesce(line.product_key, -999999),
               coalesce(line.reseller_key, -999999), coalesce(line.employee_id, 'n.a.')) AS key
    FROM ${staging.accepted_reseller_rows}
)
SELECT *
FROM keyed
ANTI JOIN staged_reseller s
    ON key = (s.sales_order_number, s.sales_order_date, coalesce(s.product_key, -999999),
              coalesce(s.reseller_key, -999999), coalesce(s.employee_id, 'n.a.'))
