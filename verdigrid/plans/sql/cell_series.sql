SELECT dense_rank() OVER (ORDER BY cell_id)::INT AS panel_no, cell_id, obs_date,
       row_number() OVER (PARTITION BY cell_id ORDER BY obs_date)::INT AS point_no, ndvi, msi
FROM {{archive_rows}}
QUALIFY panel_no <= 6
