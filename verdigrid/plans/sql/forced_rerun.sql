WITH merged AS {{merge_stage}}
SELECT run_no, stage, action, count(obs_date) AS row_count, max(obs_date) AS last_date
FROM (VALUES (1, 'merged', 'built'), (1, 'features', 'built'),
             (2, 'merged', 'reused'), (2, 'features', 'reused'),
             (3, 'merged', 'reused'), (3, 'features', 'built'),
             (4, 'merged', 'built'), (4, 'features', 'built')) t(run_no, stage, action)
LEFT JOIN merged ON run_no = 4 OR obs_date < DATE '2020-01-01'
GROUP BY ALL
