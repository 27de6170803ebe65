SELECT cell_id, count(ndvi) AS ndvi_months,
       CASE WHEN ndvi_months > 1 THEN regr_slope(ndvi, moment) END AS ndvi_slope,
       count(msi) AS msi_months,
       CASE WHEN msi_months > 1 THEN regr_slope(msi, moment) END AS msi_slope
FROM (SELECT *, year(obs_date) + (month(obs_date) - 1) / 12 AS moment FROM {{archive_rows}})
GROUP BY cell_id
