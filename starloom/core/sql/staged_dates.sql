-- Every mention of a date in staging.
SELECT *
FROM (
    SELECT sales_order_date AS full_date, true AS is_sale, ta_insert_dt,
           sales_order_date_day_of_week AS weekday
    FROM staged_reseller
    UNION ALL
    SELECT target_date, false, ta_insert_dt, target_date_day_of_week FROM staged_reseller
    UNION ALL
    SELECT full_date, true, ta_insert_dt, NULL FROM staged_online
)
WHERE full_date IS NOT NULL
