SELECT cell_id, min(obs_date) AS first_day, max(obs_date) AS last_day, count(*) AS day_count,
       max(temperature_2m) AS max_temperature
FROM (SELECT *, obs_date - row_number() OVER (PARTITION BY cell_id ORDER BY obs_date)::INT AS run
      FROM {{latest_days}} WHERE precipitation < 1)
GROUP BY cell_id, run
