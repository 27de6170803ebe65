-- The distinct logged forecasts that have both values.
SELECT DISTINCT *, actual - predicted AS residual
FROM forecast_log
WHERE NOT isnan(actual) AND NOT isnan(predicted)
