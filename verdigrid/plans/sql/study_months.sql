-- The 48 months of the default period.
SELECT moment::DATE AS month_start
FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(moment)
