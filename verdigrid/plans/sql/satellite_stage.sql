SELECT area_id, cell_id, obs_date, lon, lat, median(ndvi) AS ndvi, median(msi) AS msi
FROM (SELECT *, month_start AS obs_date FROM {{grid_cells}} JOIN {{area_months}} USING (area_id))
LEFT JOIN {{centre_samples}} USING (area_id, cell_id, obs_date)
GROUP BY ALL
