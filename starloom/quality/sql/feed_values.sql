-- One row per row and field of both feeds, with empty text for null.
SELECT 'reseller' AS feed, delivery_dt, field_name, coalesce(text, '') AS text
FROM reseller_feed UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (delivery_dt))))
UNION ALL
SELECT 'online', delivery_dt, field_name, coalesce(text, '')
FROM online_feed UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (delivery_dt))))
