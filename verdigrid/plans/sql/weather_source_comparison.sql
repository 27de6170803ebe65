SELECT obs_date, count(*) AS cells,
       avg(d.temperature_2m - h.temperature_2m) AS temperature_bias,
       avg(abs(d.temperature_2m - h.temperature_2m)) AS temperature_mae,
       avg(d.precipitation - h.precipitation) AS precipitation_bias,
       avg(abs(d.precipitation - h.precipitation)) AS precipitation_mae
FROM {{weather_stage_daily}} d
JOIN {{weather_stage_hourly}} h USING (cell_id, lon, lat, obs_date)
GROUP BY obs_date
