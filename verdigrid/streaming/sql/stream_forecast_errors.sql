SELECT model_name, obs_date, count(*) AS pairs, avg(residual) AS bias, avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse
FROM {{scored_pairs}}
GROUP BY ALL
