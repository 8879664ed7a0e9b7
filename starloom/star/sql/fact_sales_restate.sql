WITH sales AS (
    SELECT *, coalesce(sales_amount, 0) - coalesce(cost, 0) AS profit FROM ${star.first_sales}
)
SELECT DISTINCT ON (sales_order_id)
       sales_order_surr_id, sales_order_id, sales_dt,
       date_trunc('month', sales_dt)::DATE AS sales_month,
       s.sales_amount, s.cost, s.profit, s.quantity, s.unit_price, f.insert_dt,
       if((s.sales_amount, s.cost, s.profit, s.quantity, s.unit_price)
              IS DISTINCT FROM (f.sales_amount, f.cost, f.profit, f.quantity, f.unit_price),
          TIMESTAMP '2025-01-15', f.update_dt) AS update_dt
FROM fct_sales_orders f JOIN sales s USING (sales_order_id)
ORDER BY sales_order_surr_id
