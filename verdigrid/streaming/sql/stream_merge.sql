WITH indices AS (
    SELECT DISTINCT * REPLACE (if(isnan(ndvi), NULL, ndvi) AS ndvi,
                               if(isnan(msi), NULL, msi) AS msi)
    FROM index_readings
), weather AS (
    SELECT DISTINCT cell_id, obs_date, lon, lat,
           if(isnan(temperature_2m), NULL, temperature_2m) AS temperature_2m,
           if(isnan(precipitation), NULL, precipitation) AS precipitation,
           if(isnan(shortwave_radiation), NULL, shortwave_radiation) AS shortwave_radiation,
           if(isnan(soil_moisture_0_to_7cm), NULL, soil_moisture_0_to_7cm) AS soil_moisture_0_to_7cm
    FROM cell_weather
)
SELECT cell_id, obs_date, coalesce(s.lon, w.lon) AS lon, coalesce(s.lat, w.lat) AS lat,
       CASE WHEN ndvi IS NOT NULL THEN least(greatest(ndvi, -1), 1) END AS ndvi,
       CASE WHEN msi IS NOT NULL THEN least(greatest(msi, 0), 10) END AS msi,
       temperature_2m, precipitation, shortwave_radiation, soil_moisture_0_to_7cm
FROM indices s JOIN weather w USING (cell_id, obs_date)
WHERE coalesce(ndvi, msi) IS NOT NULL
