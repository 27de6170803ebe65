SELECT cell_id, obs_date, c.lon, c.lat,
       temperature_2m, precipitation, shortwave_radiation, soil_moisture_0_to_7cm
FROM {{cell_registry}} c
JOIN {{point_months}} p ON p.lon BETWEEN west AND east AND p.lat BETWEEN south AND north
WHERE year(obs_date) BETWEEN 2021 AND 2024
QUALIFY row_number() OVER (PARTITION BY cell_id, c.lon, c.lat, obs_date
    ORDER BY sqrt((p.lat - c.lat) ** 2 + (p.lon - c.lon) ** 2), p.lat, p.lon) = 1
