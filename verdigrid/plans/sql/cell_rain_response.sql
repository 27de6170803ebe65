-- Each effect is its simple slope less what it owes to the other predictor.
WITH archive AS {{archive_rows}}, observed AS (
    SELECT now.cell_id, now.ndvi, past.precipitation AS rain, past.temperature_2m AS heat
    FROM archive now
    JOIN archive past
      ON past.cell_id = now.cell_id AND past.obs_date + INTERVAL 1 MONTH = now.obs_date
    WHERE now.ndvi + past.precipitation + past.temperature_2m IS NOT NULL
), fits AS (
    SELECT cell_id, count(ndvi) AS cases,
           CASE WHEN cases >= 4 AND count(DISTINCT rain) > 1 AND count(DISTINCT heat) > 1
                 AND corr(rain, heat) ** 2 <= 0.9999 THEN 1 - corr(rain, heat) ** 2 END AS unshared,
           (regr_slope(ndvi, rain) - regr_slope(ndvi, heat) * regr_slope(heat, rain)) / unshared
               AS rain_effect,
           (regr_slope(ndvi, heat) - regr_slope(ndvi, rain) * regr_slope(rain, heat)) / unshared
               AS heat_effect,
           avg(ndvi) - rain_effect * avg(rain) - heat_effect * avg(heat) AS intercept
    FROM (SELECT DISTINCT cell_id FROM archive) LEFT JOIN observed USING (cell_id)
    GROUP BY cell_id
)
SELECT cell_id, cases, intercept, rain_effect, heat_effect FROM fits
