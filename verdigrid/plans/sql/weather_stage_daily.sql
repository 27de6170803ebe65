SELECT cell_id, date_trunc('month', obs_date)::DATE AS obs_date,
       arg_max(lon, payload_id) AS lon, arg_max(lat, payload_id) AS lat,
       avg(temperature_2m) AS temperature_2m, coalesce(sum(precipitation), 0) AS precipitation,
       coalesce(sum(shortwave_radiation), 0) AS shortwave_radiation
FROM {{latest_days}}
GROUP BY 1, 2
