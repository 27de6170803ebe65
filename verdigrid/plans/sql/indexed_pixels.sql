-- The distinct pixel rows with their month and indices.
SELECT *, date_trunc('month', sensed_at)::DATE AS obs_date,
       CASE WHEN b4 >= 0 AND b8 >= 0 AND NOT isnan(b4 + b8)
            THEN (b8 - b4) / nullif(b8 + b4, 0) END AS ndvi,
       CASE WHEN NOT isnan(b8 + b11) THEN b11 / nullif(b8, 0) END AS msi
FROM (SELECT DISTINCT * FROM band_pixels)
