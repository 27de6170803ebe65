SELECT scene_id, lon, lat, sensed_at::DATE AS sensed_on, ndvi, msi
FROM {{indexed_pixels}}
WHERE cloud_pct < 20
