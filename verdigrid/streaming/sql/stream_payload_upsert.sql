SELECT cell_id, obs_date, payload_id, temperature_2m, precipitation, shortwave_radiation
FROM {{latest_days}}
