WITH variables AS (
    SELECT unnest(['ndvi', 'msi', 'temperature_2m', 'precipitation']) AS variable
), stacked AS (
    SELECT cell_id, unnest(['ndvi', 'msi', 'temperature_2m', 'precipitation']) AS variable,
           unnest([ndvi, msi, temperature_2m, precipitation]) AS amount,
           unnest([raw_ndvi, raw_msi, temperature_2m, precipitation]) AS raw
    FROM {{clipped_pairs}}
), bounds AS (
    SELECT variable, quantile_cont(amount, 0.01e0) AS low, quantile_cont(amount, 0.99e0) AS high
    FROM stacked GROUP BY variable
)
SELECT variable, count(amount) AS present, count(cell_id) - count(amount) AS missing,
       count(*) FILTER (amount != raw) AS clipped, low, high,
       count(*) FILTER (amount < low - 1e-12) AS masked_low,
       count(*) FILTER (amount > high + 1e-12) AS masked_high
FROM variables LEFT JOIN stacked USING (variable) LEFT JOIN bounds USING (variable)
GROUP BY ALL
