WITH judged AS (
    SELECT *, regexp_replace(text, '[$,]', '', 'g') AS bare,
           regexp_full_match(text, whole) AS is_whole,
           regexp_full_match(text, fraction) AS is_fraction,
           text = '' OR CASE
               WHEN field_name IN ('unit_price', 'total_sales', 'cost', 'target')
                   THEN bare = '' OR (regexp_full_match(bare, fraction)
                                      AND try_cast(bare AS DECIMAL(19, 4)) IS NOT NULL)
               WHEN field_name IN ('salesamount', 'unitcost', 'unitprice', 'yearlyincome')
                   THEN is_fraction AND try_cast(text AS DECIMAL(19, 4)) IS NOT NULL
               WHEN field_name = 'weight'
                   THEN is_fraction AND try_cast(text AS DECIMAL(18, 4)) IS NOT NULL
               WHEN field_name LIKE '%key'
                   THEN is_whole AND try_cast(text AS BIGINT) IS NOT NULL
               WHEN field_name = 'quantity'
                   THEN is_whole AND try_cast(text AS INTEGER) IS NOT NULL
               WHEN field_name IN ('totalchildren', 'numberchildrenathome', 'numbercarsowned')
                   THEN is_whole AND try_cast(text AS SMALLINT) IS NOT NULL
               WHEN field_name LIKE '%date%' AND field_name NOT LIKE '%week'
                   THEN regexp_full_match(text, day) AND try_cast(text AS DATE) IS NOT NULL
               ELSE true
           END AS readable
    FROM ${quality.feed_values}, ${staging.field_forms}
)
SELECT feed, delivery_dt, field_name, count(*) AS row_count,
       count(*) FILTER (text = '') AS missing_rows,
       count(*) FILTER (regexp_full_match(text, ' +')) AS blank_rows,
       count(*) FILTER (trim(text, ' ') NOT IN ('', text)) AS padded_rows,
       count(*) FILTER (NOT readable) AS unreadable_rows
FROM judged
GROUP BY ALL
