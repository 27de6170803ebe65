SELECT model_name, cell_id, obs_date, dataset, actual, predicted, residual,
       min(actual) OVER model AS line_min, max(actual) OVER model AS line_max,
       CASE WHEN row_number() OVER listed <= 100 THEN row_number() OVER listed - 1 END::INT
           AS sample_no
FROM {{scored_pairs}}
WINDOW model AS (PARTITION BY model_name),
       listed AS (PARTITION BY model_name ORDER BY cell_id, obs_date)
