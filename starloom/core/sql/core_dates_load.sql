-- Unstated: date_surr_id
WITH greatest AS (
    SELECT full_date, max(europe_season) AS europe_season,
           max(north_america_season) AS north_america_season, max(asia_season) AS asia_season
    FROM ${core.tidy_online_sales} GROUP BY ALL
), linked AS (
    SELECT * FROM greatest
    SEMI JOIN ${core.tidy_online_sales} USING (europe_season, north_america_season, asia_season)
)
SELECT DISTINCT full_date, 'Q' || quarter(full_date) AS quarter,
       coalesce(COLUMNS('_season$'), 'n.a.'), full_date::TEXT AS source_id
FROM ${core.staged_dates} LEFT JOIN linked USING (full_date)
WHERE full_date <> DATE '1900-01-01'
