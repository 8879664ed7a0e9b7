-- Unstated: log_message
WITH deliveries AS (
    SELECT 'reseller' AS feed, delivery_dt, bool_or(flaw IS NOT NULL AND NOT keyless) AS refused
    FROM ${staging.judged_reseller_rows} GROUP BY ALL
    UNION ALL
    SELECT 'online', delivery_dt, bool_or(flaw IS NOT NULL AND NOT keyless)
    FROM ${staging.judged_online_rows} GROUP BY ALL
), appended AS (
    SELECT 'reseller' AS feed, delivery_dt, count(*) AS n
    FROM ${staging.stage_reseller_incremental_load} GROUP BY ALL
    UNION ALL
    SELECT 'online', delivery_dt, count(*)
    FROM ${staging.stage_online_incremental_load} GROUP BY ALL
)
SELECT feed, delivery_dt, if(refused, 'error', 'loaded') AS status, coalesce(n, 0) AS rows_affected,
       (row_number() OVER (ORDER BY delivery_dt DESC, feed))::INTEGER AS recency
FROM deliveries LEFT JOIN appended USING (feed, delivery_dt)
