SELECT cell_id, obs_date, min(obs_date) OVER six AS first_date,
       list(features) OVER six AS feature_steps, label
FROM {{feature_matrix}}
WINDOW six AS (PARTITION BY cell_id ORDER BY obs_date ROWS 5 PRECEDING)
QUALIFY count(*) OVER six = 6
