SELECT scene_id, landed_rows, count(*) AS pixels,
       count(*) FILTER (qa60 & 3072 != 0) AS cloud_pixels,
       count(*) - count(ndvi) AS invalid_pixels, avg(ndvi) AS mean_ndvi,
       min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north
FROM {{indexed_pixels}}
JOIN (SELECT scene_id, count(*) AS landed_rows FROM band_pixels GROUP BY ALL) USING (scene_id)
GROUP BY ALL
