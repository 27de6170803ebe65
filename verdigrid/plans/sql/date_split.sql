WITH dates AS (
    SELECT obs_date, count(*) AS samples, avg(label) AS mean_label,
           row_number() OVER (ORDER BY obs_date) AS date_no,
           count(*) OVER () * 4 // 5 AS before_test
    FROM {{feature_matrix}} GROUP BY obs_date
)
SELECT obs_date,
       CASE WHEN date_no > before_test THEN 'test'
            WHEN date_no > before_test * 4 // 5 THEN 'validation' ELSE 'train' END AS dataset,
       samples, mean_label
FROM dates
