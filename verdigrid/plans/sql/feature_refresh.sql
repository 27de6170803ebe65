SELECT cell_id, obs_date, ndvi, ndvi_lag_1, ndvi_lag_12, ndvi_rolling_12,
       temperature_2m_normalized, precipitation_normalized, ndvi_next,
       CASE max(obs_date) OVER ()
            WHEN obs_date THEN 'inserted'
            WHEN max(obs_date) OVER (PARTITION BY cell_id) THEN 'updated'
            ELSE 'kept' END AS origin
FROM {{feature_stage}}
