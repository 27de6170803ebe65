SELECT area_id, concat('cell_', i, '_', j) AS cell_id, i::INT AS grid_row, j::INT AS grid_col,
       min_lon + j * lon_step AS west, west + lon_step AS east,
       min_lat + i * lat_step AS south, south + lat_step AS north,
       min_lon + (j + 0.5e0) * lon_step AS lon, min_lat + (i + 0.5e0) * lat_step AS lat
FROM (SELECT *, unnest(range(grid_cols)) AS j
      FROM (SELECT *, unnest(range(grid_rows)) AS i FROM {{area_grids}}))
