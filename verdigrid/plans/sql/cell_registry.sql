SELECT *, count(*) OVER (PARTITION BY cell_id) AS positions,
       min(lon) OVER () AS west, max(lon) OVER () AS east,
       min(lat) OVER () AS south, max(lat) OVER () AS north
FROM {{located_cells}}
