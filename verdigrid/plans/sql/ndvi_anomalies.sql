WITH known AS (SELECT * FROM {{archive_rows}} WHERE ndvi IS NOT NULL)
SELECT k.cell_id, k.obs_date, k.ndvi, count(p.ndvi) AS peer_years, avg(p.ndvi) AS normal,
       k.ndvi - normal AS anomaly,
       (k.ndvi - least(k.ndvi, min(p.ndvi)))
           / nullif(greatest(k.ndvi, max(p.ndvi)) - least(k.ndvi, min(p.ndvi)), 0)
           AS condition_index
FROM known k
LEFT JOIN known p
  ON p.cell_id = k.cell_id AND month(p.obs_date) = month(k.obs_date) AND p.obs_date != k.obs_date
GROUP BY 1, 2, 3
