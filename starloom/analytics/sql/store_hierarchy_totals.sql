WITH RECURSIVE stores AS (
    SELECT DISTINCT ON (store_3nf_id) store_3nf_id AS id, entity_description, store_parent_entity
    FROM dim_stores WHERE store_3nf_id <> -1 ORDER BY store_surr_id DESC
), parents AS (
    SELECT child.id, min(above.id) AS parent
    FROM stores child JOIN stores above ON above.entity_description = child.store_parent_entity
    WHERE child.store_parent_entity <> 'n.a.'
    GROUP BY ALL
), climbs (member, id, path) AS (
    SELECT id, id, [id] FROM stores
    UNION ALL
    SELECT member, parent, list_append(path, parent)
    FROM climbs JOIN parents USING (id)
    WHERE NOT list_contains(path, parent)
), sold AS (
    SELECT store_3nf_id AS member, sum(sales) AS sales, sum(profit) AS profit
    FROM ${reports.priced_sales} GROUP BY ALL
)
SELECT id AS store_3nf_id, entity_description, count(*) AS member_count,
       max(len(path) - 1)::INTEGER AS levels_below,
       coalesce(sum(sales) FILTER (member = id), 0) AS own_sales,
       coalesce(sum(sales), 0) AS total_sales, coalesce(sum(profit), 0) AS total_profit
FROM climbs JOIN stores USING (id) LEFT JOIN sold USING (member)
GROUP BY ALL
