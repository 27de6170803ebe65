WITH archive AS {{colored_rows}}
SELECT now.cell_id, now.obs_date, now.lon, now.lat, now.ndvi,
       past.ndvi AS previous_ndvi, past.ndvi_color AS previous_color
FROM archive now
JOIN archive past ON past.cell_id = now.cell_id AND past.obs_date + INTERVAL 1 MONTH = now.obs_date
WHERE now.ndvi <= 0.3e0 AND past.ndvi > 0.3e0
