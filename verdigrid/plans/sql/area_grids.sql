-- The study areas that have cells, with their steps and numbers of rows and columns.
WITH steps AS (
    SELECT *, coalesce(if(isnan(grid_size_km), NULL, grid_size_km), 1) * 0.009e0 AS lat_step,
           lat_step / cos(radians((min_lat + max_lat) / 2)) AS lon_step,
           coalesce(if(isnan(cloud_cover_max), NULL, cloud_cover_max), 20) AS cloud_limit
    FROM study_areas
)
SELECT *, ceil((max_lat - min_lat) / lat_step)::BIGINT AS grid_rows,
       ceil((max_lon - min_lon) / lon_step)::BIGINT AS grid_cols
FROM steps
WHERE lat_step > 0 AND max_lat > min_lat AND max_lon > min_lon
