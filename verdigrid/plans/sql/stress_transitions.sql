WITH known AS (SELECT * FROM {{colored_rows}} WHERE ndvi IS NOT NULL)
SELECT *, moves / sum(moves) OVER (PARTITION BY season, from_color) AS probability
FROM (SELECT (month(a.obs_date) % 12 // 3)::INT AS season, a.ndvi_color AS from_color,
             b.ndvi_color AS to_color, count(*) AS moves
      FROM known a
      JOIN known b ON a.cell_id = b.cell_id AND a.obs_date + INTERVAL 1 MONTH = b.obs_date
      GROUP BY ALL)
