SELECT payload_id, unnest(range(len(dates)))::INT AS day_no, cell_id,
       unnest(dates)::DATE AS obs_date, lon, lat,
       unnest(series[1]::DOUBLE[]) AS temperature_2m,
       unnest(series[2]::DOUBLE[]) AS precipitation,
       unnest(series[3]::DOUBLE[]) AS shortwave_radiation
FROM {{judged_payloads}}
WHERE status = 'ok'
