SELECT obs_date, cell_id, lon, lat, msi, msi_color AS color,
       coalesce(printf('MSI: %.3f', msi), 'MSI: nan') AS label, center_lon, center_lat
FROM {{colored_rows}}
