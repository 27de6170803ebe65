WITH known AS (
    SELECT * FROM {{archive_rows}} WHERE ndvi IS NOT NULL
), wanted AS (
    SELECT cell_id,
           unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 MONTH))::DATE AS obs_date
    FROM known GROUP BY cell_id
)
SELECT w.cell_id, w.obs_date,
       b.ndvi + (a.ndvi - b.ndvi) * datediff('month', b.obs_date, w.obs_date)
           / greatest(datediff('month', b.obs_date, a.obs_date), 1) AS ndvi,
       b.obs_date != w.obs_date AS filled
FROM wanted w
ASOF JOIN known b ON w.cell_id = b.cell_id AND w.obs_date >= b.obs_date
ASOF JOIN known a ON w.cell_id = a.cell_id AND w.obs_date <= a.obs_date
