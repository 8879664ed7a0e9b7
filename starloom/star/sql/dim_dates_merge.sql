-- Unstated: date_surr_id
WITH runs (run_at, sees_before) AS (
    VALUES (TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-01'),
           (TIMESTAMP '2025-01-15', TIMESTAMP 'infinity')
), first_seen AS (
    SELECT full_date, min(run_at) AS run_at
    FROM ${core.staged_dates} JOIN runs ON ta_insert_dt < sees_before
    WHERE full_date <> DATE '1900-01-01'
    GROUP BY ALL
), online AS (
    SELECT run_at, full_date, europe_season, north_america_season, asia_season
    FROM ${core.tidy_online_sales} JOIN runs ON ta_insert_dt < sees_before
), linked AS (
    SELECT *
    FROM (SELECT run_at, full_date, max(COLUMNS('_season$')) FROM online GROUP BY ALL)
    SEMI JOIN online USING (run_at, europe_season, north_america_season, asia_season)
)
SELECT full_date, 'Q' || quarter(full_date) AS quarter, coalesce(COLUMNS('_season$'), 'n.a.'),
       run_at AS insert_dt, TIMESTAMP '2025-01-15' AS update_dt
FROM first_seen LEFT JOIN linked USING (run_at, full_date)
