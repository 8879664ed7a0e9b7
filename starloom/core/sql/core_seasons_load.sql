-- Unstated: season_surr_id
SELECT DISTINCT europe_season, north_america_season, asia_season,
       concat_ws('|', europe_season, north_america_season, asia_season) AS source_id
FROM ${core.tidy_online_sales}
WHERE (europe_season, north_america_season, asia_season) <> ('n.a.', 'n.a.', 'n.a.')
