-- The default features. Expects a table "panel" with an area_id.
SELECT *,
       lag(ndvi, 1) OVER series AS ndvi_lag_1,
       lag(ndvi, 2) OVER series AS ndvi_lag_2,
       lag(ndvi, 3) OVER series AS ndvi_lag_3,
       lag(ndvi, 6) OVER series AS ndvi_lag_6,
       lag(ndvi, 12) OVER series AS ndvi_lag_12,
       lag(msi, 1) OVER series AS msi_lag_1,
       lag(msi, 2) OVER series AS msi_lag_2,
       lag(msi, 3) OVER series AS msi_lag_3,
       lag(msi, 6) OVER series AS msi_lag_6,
       lag(msi, 12) OVER series AS msi_lag_12,
       lag(temperature_2m, 1) OVER series AS temperature_2m_lag_1,
       lag(temperature_2m, 2) OVER series AS temperature_2m_lag_2,
       lag(temperature_2m, 3) OVER series AS temperature_2m_lag_3,
       lag(temperature_2m, 6) OVER series AS temperature_2m_lag_6,
       lag(temperature_2m, 12) OVER series AS temperature_2m_lag_12,
       lag(precipitation, 1) OVER series AS precipitation_lag_1,
       lag(precipitation, 2) OVER series AS precipitation_lag_2,
       lag(precipitation, 3) OVER series AS precipitation_lag_3,
       lag(precipitation, 6) OVER series AS precipitation_lag_6,
       lag(precipitation, 12) OVER series AS precipitation_lag_12,
       avg(ndvi) OVER (series ROWS 2 PRECEDING) AS ndvi_rolling_3,
       avg(ndvi) OVER (series ROWS 5 PRECEDING) AS ndvi_rolling_6,
       avg(ndvi) OVER (series ROWS 11 PRECEDING) AS ndvi_rolling_12,
       avg(msi) OVER (series ROWS 2 PRECEDING) AS msi_rolling_3,
       avg(msi) OVER (series ROWS 5 PRECEDING) AS msi_rolling_6,
       avg(msi) OVER (series ROWS 11 PRECEDING) AS msi_rolling_12,
       avg(temperature_2m) OVER (series ROWS 2 PRECEDING) AS temperature_2m_rolling_3,
       avg(temperature_2m) OVER (series ROWS 5 PRECEDING) AS temperature_2m_rolling_6,
       avg(temperature_2m) OVER (series ROWS 11 PRECEDING) AS temperature_2m_rolling_12,
       avg(precipitation) OVER (series ROWS 2 PRECEDING) AS precipitation_rolling_3,
       avg(precipitation) OVER (series ROWS 5 PRECEDING) AS precipitation_rolling_6,
       avg(precipitation) OVER (series ROWS 11 PRECEDING) AS precipitation_rolling_12,
       month(obs_date)::INT AS month, year(obs_date)::INT AS year,
       quarter(obs_date)::INT AS quarter, (month(obs_date) % 12 // 3)::INT AS season,
       sin(2 * pi() * month(obs_date) / 12) AS month_sin,
       cos(2 * pi() * month(obs_date) / 12) AS month_cos,
       ndvi * temperature_2m AS ndvi_temp_interaction,
       msi * precipitation AS msi_precip_interaction,
       ndvi / nullif(msi + 1e-8, 0) AS ndvi_msi_ratio,
       (temperature_2m - least(greatest(avg(temperature_2m) OVER cell,
            min(temperature_2m) OVER cell), max(temperature_2m) OVER cell))
           / (stddev_samp(temperature_2m) OVER cell + 1e-8) AS temperature_2m_normalized,
       (precipitation - least(greatest(avg(precipitation) OVER cell,
            min(precipitation) OVER cell), max(precipitation) OVER cell))
           / (stddev_samp(precipitation) OVER cell + 1e-8) AS precipitation_normalized,
       lead(ndvi) OVER series AS ndvi_next
FROM panel
WINDOW cell AS (PARTITION BY area_id, cell_id),
       series AS (PARTITION BY area_id, cell_id ORDER BY obs_date)
