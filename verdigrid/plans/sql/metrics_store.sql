SELECT model_name, dataset, unnest(['rmse', 'mae', 'r2']) AS metric,
       coalesce(unnest([rmse, mae, r2]), 0) AS value
FROM (SELECT DISTINCT model_name, unnest(['train', 'validation', 'test']) AS dataset
      FROM forecast_log)
LEFT JOIN {{regression_metrics}} USING (model_name, dataset)
