WITH indices AS (
    SELECT * REPLACE (CASE WHEN msi IS NOT NULL THEN least(greatest(msi, 0), 10) END AS msi)
    FROM {{satellite_stage}} WHERE coalesce(ndvi, msi) IS NOT NULL
), pairs AS (
    SELECT s.*, temperature_2m, precipitation, shortwave_radiation
    FROM indices s LEFT JOIN {{point_months}} p USING (obs_date)
    QUALIFY row_number() OVER (PARTITION BY area_id, cell_id, obs_date
        ORDER BY sqrt((p.lat - s.lat) ** 2 + (p.lon - s.lon) ** 2), p.lat, p.lon) = 1
), panel AS {{cleaned_months}}
SELECT * FROM {{panel_features}}
