WITH served AS (
    SELECT cell_id, c.lon, c.lat, p.lat AS latitude, p.lon AS longitude,
           sqrt((p.lat - c.lat) ** 2 + (p.lon - c.lon) ** 2) AS distance, obs_date
    FROM {{located_cells}} c, {{point_months}} p
    QUALIFY row_number() OVER (PARTITION BY cell_id, c.lon, c.lat, obs_date
                               ORDER BY distance, p.lat, p.lon) = 1
)
SELECT * EXCLUDE (obs_date), count(*) AS month_count,
       min(obs_date) AS first_month, max(obs_date) AS last_month
FROM served
GROUP BY ALL
