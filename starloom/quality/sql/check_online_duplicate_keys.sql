WITH delivered AS (
    SELECT try_cast(onlinesaleskey AS BIGINT) AS online_sales_key, count(*) AS feed_rows,
           count(DISTINCT delivery_dt) AS deliveries
    FROM online_feed, ${staging.field_forms}
    WHERE regexp_full_match(onlinesaleskey, whole) AND online_sales_key IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, s.ta_insert_dt IS NOT NULL AS already_staged, feed_rows + already_staged::INTEGER AS cnt
FROM delivered d LEFT JOIN staged_online s USING (online_sales_key)
WHERE cnt > 1
