SELECT nullif(cell_id, '') AS cell_id, obs_date, lon, lat,
       if(isnan(ndvi), NULL, ndvi) AS ndvi, if(isnan(msi), NULL, msi) AS msi
FROM index_readings
