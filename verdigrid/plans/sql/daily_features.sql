-- The feature table from daily temperature and precipitation, with days counted in UTC.
WITH daily_payloads AS (
    SELECT reply_id AS payload_id, area_id || '/' || cell_id AS cell_id, 0e0 AS lon, 0e0 AS lat,
           http_status, body
    FROM daily_replies WHERE time_zone = 'UTC'
), pairs AS (
    SELECT s.* REPLACE (CASE WHEN msi IS NOT NULL THEN least(greatest(msi, 0), 10) END AS msi),
           temperature_2m, precipitation, NULL::DOUBLE AS shortwave_radiation
    FROM {{satellite_stage}} s
    LEFT JOIN {{weather_stage_daily}} w
        ON w.cell_id = s.area_id || '/' || s.cell_id AND w.obs_date = s.obs_date
    WHERE coalesce(ndvi, msi) IS NOT NULL
), panel AS {{cleaned_months}}
SELECT * FROM {{panel_features}}
