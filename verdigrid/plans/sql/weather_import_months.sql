SELECT file_id, date_trunc('month', valid_time)::DATE AS obs_date, lat, lon, count(*) AS readings,
       avg(temperature_2m) AS temperature_2m,
       sum(coalesce(precipitation, 0)) FILTER (has_rain) AS precipitation,
       avg(shortwave_radiation) AS shortwave_radiation,
       avg(soil_moisture_0_to_7cm) AS soil_moisture_0_to_7cm
FROM {{imported_readings}}
GROUP BY ALL
