WITH tests AS (SELECT * FROM {{scored_pairs}} WHERE dataset = 'test')
SELECT cell_id, count(*) AS month_count, sqrt(avg(b.residual ** 2)) AS baseline_rmse,
       sqrt(avg(a.residual ** 2)) AS advanced_rmse,
       CASE WHEN abs(baseline_rmse - advanced_rmse) < 1e-9 THEN 'tie'
            WHEN baseline_rmse < advanced_rmse THEN 'baseline' ELSE 'advanced' END AS winner
FROM tests b JOIN tests a USING (cell_id, obs_date)
WHERE b.model_name = 'baseline' AND a.model_name = 'advanced'
GROUP BY cell_id
