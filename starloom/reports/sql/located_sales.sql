-- The same with the place of each sale.
SELECT s.*, coalesce(country, 'n.a.') AS country, coalesce(state, 'n.a.') AS state,
       coalesce(city, 'n.a.') AS city
FROM ${reports.priced_sales} s
LEFT JOIN (
    SELECT DISTINCT ON (geography_3nf_id) * FROM dim_geography ORDER BY geography_surr_id DESC
) USING (geography_3nf_id)
