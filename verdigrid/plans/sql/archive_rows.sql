-- The monthly archive with NaN as null.
SELECT cell_id, obs_date, lon, lat,
       if(isnan(ndvi), NULL, ndvi) AS ndvi, if(isnan(msi), NULL, msi) AS msi,
       if(isnan(temperature_2m), NULL, temperature_2m) AS temperature_2m,
       if(isnan(precipitation), NULL, precipitation) AS precipitation,
       if(isnan(shortwave_radiation), NULL, shortwave_radiation) AS shortwave_radiation
FROM cell_history
