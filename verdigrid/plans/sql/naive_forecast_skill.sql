WITH known AS (
    SELECT * FROM {{archive_rows}} WHERE ndvi IS NOT NULL
), misses AS (
    SELECT unnest(['persistence', 'last_year']) AS method,
           (month(k.obs_date) % 12 // 3)::INT AS season, k.ndvi - unnest([m.ndvi, y.ndvi]) AS miss
    FROM known k
    JOIN known m ON m.cell_id = k.cell_id AND m.obs_date + INTERVAL 1 MONTH = k.obs_date
    JOIN known y ON y.cell_id = k.cell_id AND y.obs_date + INTERVAL 12 MONTH = k.obs_date
)
SELECT method, season, count(*) AS cases, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM misses
GROUP BY ALL
