WITH steps AS (
    SELECT *, datediff('month', obs_date, lead(obs_date) OVER series) - 1 AS gap,
           datediff('month', lag(obs_date, 12) OVER series, obs_date) AS span
    FROM cell_history WINDOW series AS (PARTITION BY cell_id ORDER BY obs_date)
)
SELECT cell_id, count(*) AS row_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
       datediff('month', first_date, last_date) + 1 - row_count AS missing_months,
       coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (gap > 0) AS shifted_targets,
       count(*) FILTER (span > 12) AS shifted_lag_12
FROM steps
GROUP BY cell_id
