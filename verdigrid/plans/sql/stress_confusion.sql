WITH classes AS (
    SELECT model_name, dataset,
           [CASE WHEN v > 0.5e0 THEN 'green' WHEN v > 0.3e0 THEN 'yellow' ELSE 'red' END
            FOR v IN [actual, predicted]] AS own,
           unnest(['green', 'yellow', 'red']) AS actual_color
    FROM {{scored_pairs}}
)
SELECT model_name, dataset, actual_color, predicted_color,
       count(*) FILTER (own = [actual_color, predicted_color]) AS pairs,
       pairs / nullif(count(*) FILTER (own[1] = actual_color), 0) AS share
FROM (SELECT *, unnest(['green', 'yellow', 'red']) AS predicted_color FROM classes)
GROUP BY 1, 2, 3, 4
