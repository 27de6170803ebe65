SELECT cell_id, obs_date,
       CASE WHEN s.here AND w.here THEN 'both' WHEN s.here THEN 'satellite'
            ELSE 'weather' END AS side,
       coalesce(s.lon, w.lon) AS lon, coalesce(s.lat, w.lat) AS lat,
       if(isnan(ndvi), NULL, ndvi) AS ndvi,
       if(isnan(msi), NULL, msi) AS msi,
       if(isnan(temperature_2m), NULL, temperature_2m) AS temperature_2m,
       if(isnan(precipitation), NULL, precipitation) AS precipitation,
       if(isnan(shortwave_radiation), NULL, shortwave_radiation) AS shortwave_radiation,
       if(isnan(soil_moisture_0_to_7cm), NULL, soil_moisture_0_to_7cm) AS soil_moisture_0_to_7cm
FROM (SELECT *, true AS here FROM index_readings) s
FULL JOIN (SELECT *, true AS here FROM cell_weather) w USING (cell_id, obs_date)
