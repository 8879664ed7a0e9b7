WITH core AS (
    SELECT date_trunc('month', coalesce(order_dt, DATE '1900-01-01'))::DATE AS sales_month,
           sales_order_id, count(*) AS n, sum(coalesce(sales_amount, 0)) AS amount
    FROM core_sales GROUP BY ALL
), fact AS (
    SELECT date_trunc('month', sales_dt)::DATE AS sales_month,
           sales_order_id, count(*) AS n, sum(coalesce(sales_amount, 0)) AS amount
    FROM fct_sales_orders GROUP BY ALL
)
SELECT sales_month,
       coalesce(sum(core.n), 0)::BIGINT AS core_rows, coalesce(sum(fact.n), 0)::BIGINT AS fact_rows,
       core_rows - fact_rows AS row_difference,
       coalesce(sum(core.amount), 0) AS core_amount, coalesce(sum(fact.amount), 0) AS fact_amount,
       core_amount - fact_amount AS amount_difference,
       count(*) FILTER (fact.n IS NULL) AS missing_ids,
       count(*) FILTER (core.n IS NULL) AS extra_ids,
       count(*) FILTER (core.n <> fact.n OR core.amount <> fact.amount) AS differing_ids,
       missing_ids + extra_ids + differing_ids = 0 AS reconciled
FROM core FULL JOIN fact USING (sales_month, sales_order_id)
GROUP BY sales_month
