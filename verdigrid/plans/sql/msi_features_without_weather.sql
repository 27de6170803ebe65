SELECT cell_id, obs_date, lon, lat, ndvi, msi,
       ndvi_lag_1, ndvi_lag_2, ndvi_lag_3, msi_lag_1, msi_lag_2, msi_lag_3,
       ndvi_rolling_3, ndvi_rolling_6, msi_rolling_3, msi_rolling_6,
       month, year, quarter, season, month_sin, month_cos, ndvi_msi_ratio,
       lead(msi) OVER (PARTITION BY cell_id ORDER BY obs_date) AS msi_next
FROM {{feature_stage}}
