WITH landed AS (
    SELECT latitude, longitude, valid_time, date_trunc('month', valid_time)::DATE AS obs_date,
           count(DISTINCT download_id) AS downloads,
           first(if(isnan(t2m), NULL, t2m) ORDER BY download_id DESC) AS t2m
    FROM weather_hourly GROUP BY ALL
)
SELECT latitude, longitude, obs_date, 24 * day(last_day(obs_date)) AS expected_hours,
       count(valid_time) AS landed_hours, count(*) FILTER (downloads > 1) AS revised_hours,
       count(t2m) AS valid_hours, valid_hours / expected_hours AS completeness
FROM (SELECT *, unnest((SELECT list(month_start) FROM {{study_months}})) AS obs_date
      FROM (SELECT DISTINCT latitude, longitude FROM weather_hourly))
LEFT JOIN landed USING (latitude, longitude, obs_date)
GROUP BY latitude, longitude, obs_date
