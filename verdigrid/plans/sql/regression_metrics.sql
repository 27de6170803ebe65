SELECT model_name, dataset, count(*) AS pairs, sqrt(avg(residual ** 2)) AS rmse,
       avg(abs(residual)) AS mae,
       CASE WHEN count(DISTINCT actual) > 1
            THEN 1 - sum(residual ** 2) / sum(deviation ** 2) END AS r2
FROM (SELECT *, actual - avg(actual) OVER (PARTITION BY model_name, dataset) AS deviation
      FROM {{scored_pairs}})
GROUP BY model_name, dataset
