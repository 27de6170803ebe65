SELECT area_id, cell_id, obs_date, count(*) FILTER (is_late) AS new_pixels,
       median(ndvi) FILTER (NOT is_late) AS old_ndvi, median(msi) FILTER (NOT is_late) AS old_msi,
       median(ndvi) AS ndvi, median(msi) AS msi
FROM (SELECT *, published_at >= DATE '2024-01-01' AS is_late FROM {{centre_samples}})
GROUP BY ALL
HAVING new_pixels > 0
