WITH regional AS (
    SELECT date_trunc('month', valid_time)::DATE AS obs_date,
           avg(temperature_2m) AS temperature_2m, coalesce(sum(precipitation), 0) AS precipitation,
           avg(shortwave_radiation) AS shortwave_radiation,
           avg(soil_moisture_0_to_7cm) AS soil_moisture_0_to_7cm
    FROM {{imported_readings}} WHERE lat IS NULL AND lon IS NULL GROUP BY ALL
)
SELECT cell_id, obs_date, lon, lat, regional.* EXCLUDE (obs_date)
FROM {{located_cells}}, regional
