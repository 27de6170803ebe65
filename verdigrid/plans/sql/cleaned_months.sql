-- Masks outliers per area and forms months. Expects a table "pairs" with an area_id.
WITH bounded AS (
    SELECT *, quantile_cont(ndvi, [0.01e0, 0.99e0]) OVER area AS n,
           quantile_cont(msi, [0.01e0, 0.99e0]) OVER area AS m,
           quantile_cont(temperature_2m, [0.01e0, 0.99e0]) OVER area AS t,
           quantile_cont(precipitation, [0.01e0, 0.99e0]) OVER area AS p
    FROM pairs WINDOW area AS (PARTITION BY area_id)
)
-- DuckDB's interpolation between two equal values can miss them by a rounding error.
SELECT area_id, cell_id, date_trunc('month', obs_date)::DATE AS obs_date,
       min(lon) AS lon, min(lat) AS lat,
       avg(ndvi) FILTER (ndvi BETWEEN n[1] - 1e-12 AND n[2] + 1e-12) AS ndvi,
       avg(msi) FILTER (msi BETWEEN m[1] - 1e-12 AND m[2] + 1e-12) AS msi,
       avg(temperature_2m)
           FILTER (temperature_2m BETWEEN t[1] - 1e-12 AND t[2] + 1e-12) AS temperature_2m,
       coalesce(sum(precipitation)
           FILTER (precipitation BETWEEN p[1] - 1e-12 AND p[2] + 1e-12), 0) AS precipitation,
       coalesce(sum(shortwave_radiation), 0) AS shortwave_radiation
FROM bounded
GROUP BY 1, 2, 3
