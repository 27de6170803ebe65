-- The archive with both stress classes and the centre of each month's map.
SELECT *,
       CASE WHEN ndvi > 0.5e0 THEN 'green' WHEN ndvi > 0.3e0 THEN 'yellow' ELSE 'red' END
           AS ndvi_color,
       CASE WHEN msi < 1 THEN 'green' WHEN msi < 2 THEN 'yellow' ELSE 'red' END AS msi_color,
       avg(lon) OVER (PARTITION BY obs_date) AS center_lon,
       avg(lat) OVER (PARTITION BY obs_date) AS center_lat
FROM {{archive_rows}}
