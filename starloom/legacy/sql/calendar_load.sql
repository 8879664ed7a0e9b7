SELECT full_date AS date_dt,
       coalesce(min(trim(weekday, ' ')), dayname(full_date)) AS day_of_week_name,
       monthname(full_date) AS month_name, year(full_date)::SMALLINT AS year_no
FROM ${core.staged_dates}
GROUP BY full_date
