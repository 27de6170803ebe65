SELECT obs_date, cell_id, lon, lat, ndvi, ndvi_color AS color,
       coalesce(printf('NDVI: %.3f', ndvi), 'NDVI: nan') AS label, center_lon, center_lat
FROM {{colored_rows}}
QUALIFY dense_rank() OVER (ORDER BY obs_date DESC) <= 3
