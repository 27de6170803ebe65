WITH stacked AS (
    SELECT 'index_readings' AS stage, cell_id, obs_date FROM index_readings
    UNION ALL SELECT 'cell_weather', cell_id, obs_date FROM cell_weather
    UNION ALL SELECT 'cell_history', cell_id, obs_date FROM cell_history
), numbered AS (
    SELECT *, cell_id IS NULL OR obs_date IS NULL AS is_null,
           row_number() OVER (PARTITION BY stage, cell_id, obs_date) AS copy_no
    FROM stacked
)
SELECT stage, count(copy_no) AS row_count, count(DISTINCT cell_id) AS cells,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) FILTER (is_null) AS null_keys,
       count(*) FILTER (NOT is_null AND copy_no = 2) AS repeated_keys
FROM (VALUES ('index_readings'), ('cell_weather'), ('cell_history')) t(stage)
LEFT JOIN numbered USING (stage)
GROUP BY stage
