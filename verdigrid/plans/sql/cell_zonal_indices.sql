WITH placed AS (
    SELECT *, floor((lat - min_lat) / lat_step)::BIGINT AS i,
           floor((lon - min_lon) / lon_step)::BIGINT AS j
    FROM {{area_grids}}
    JOIN {{indexed_pixels}}
      ON lon BETWEEN min_lon AND max_lon + 2 * lon_step
     AND lat BETWEEN min_lat AND max_lat + 2 * lat_step
    WHERE sensed_at >= start_date AND sensed_at < end_date AND cloud_pct < cloud_limit
)
SELECT area_id, concat('cell_', i, '_', j) AS cell_id, obs_date, count(*) AS pixels,
       avg(ndvi) AS ndvi, avg(msi) AS msi
FROM placed
WHERE i < grid_rows AND j < grid_cols
GROUP BY ALL
