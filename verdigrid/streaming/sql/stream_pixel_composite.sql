SELECT lon, lat, obs_date, count(*) AS scenes, median(ndvi) AS ndvi, median(msi) AS msi
FROM {{indexed_pixels}}
WHERE cloud_pct < 20
GROUP BY ALL
