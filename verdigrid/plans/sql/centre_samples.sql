-- The pixel rows that each cell uses.
SELECT area_id, cell_id, obs_date, published_at, ndvi, msi
FROM {{grid_cells}} c
JOIN {{area_grids}} a USING (area_id)
JOIN {{indexed_pixels}} p
  ON floor(p.lon / 0.00009e0) = floor(c.lon / 0.00009e0)
 AND floor(p.lat / 0.00009e0) = floor(c.lat / 0.00009e0)
WHERE obs_date >= start_date AND sensed_at < end_date AND cloud_pct < cloud_limit
