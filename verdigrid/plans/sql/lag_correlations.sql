WITH anomalies AS (
    SELECT cell_id, obs_date, ndvi - avg(ndvi) OVER same AS ndvi,
           precipitation - avg(precipitation) OVER same AS rain,
           temperature_2m - avg(temperature_2m) OVER same AS heat
    FROM {{archive_rows}} WINDOW same AS (PARTITION BY cell_id, month(obs_date))
), paired AS (
    SELECT later.ndvi, datediff('month', earlier.obs_date, later.obs_date)::INT AS lag_months,
           unnest(['precipitation', 'temperature_2m']) AS driver,
           unnest([earlier.rain, earlier.heat]) AS cause
    FROM anomalies later JOIN anomalies earlier USING (cell_id)
    WHERE later.ndvi IS NOT NULL
)
SELECT driver, lag_months, count(cause) AS pairs,
       CASE WHEN least(regr_sxx(ndvi, cause), regr_syy(ndvi, cause)) >= 1e-18 * pairs
            THEN corr(ndvi, cause) END AS correlation
FROM (SELECT *, unnest([1, 2, 3, 6, 12]) AS lag_months
      FROM (VALUES ('precipitation'), ('temperature_2m')) t(driver))
LEFT JOIN paired USING (driver, lag_months)
GROUP BY driver, lag_months
