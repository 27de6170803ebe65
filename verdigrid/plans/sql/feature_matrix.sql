SELECT *
FROM (SELECT cell_id, obs_date,
             list_value(*COLUMNS(* EXCLUDE (cell_id, obs_date, lon, lat, ndvi, msi, ndvi_next)))
                 AS features,
             ndvi_next AS label
      FROM {{feature_stage}})
WHERE list_count(features) = 46 AND label IS NOT NULL
