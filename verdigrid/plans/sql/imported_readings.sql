-- Imported rows under common names and units, and whether they name rain.
WITH entries AS (
    SELECT import_id, file_id,
           coalesce([a FOR a IN time_axes IF a.axis_name = 'time'][1],
                    [a FOR a IN time_axes IF a.axis_name = 'valid_time'][1],
                    [a FOR a IN time_axes IF a.axis_name = 'datetime'][1]) AS axis,
           [r FOR r IN readings IF r.var_name = 'latitude'][1] AS long_lat,
           [r FOR r IN readings IF r.var_name = 'longitude'][1] AS long_lon,
           [r FOR r IN readings IF r.var_name = 'lat'][1] AS short_lat,
           [r FOR r IN readings IF r.var_name = 'lon'][1] AS short_lon,
           CASE WHEN long_lat IS NOT NULL AND long_lon IS NOT NULL THEN [long_lat, long_lon]
                WHEN short_lat IS NOT NULL AND short_lon IS NOT NULL THEN [short_lat, short_lon]
           END AS place,
           [r FOR r IN readings IF r.var_name IN ('t2m', '2m_temperature')][1] AS heat,
           [r FOR r IN readings IF r.var_name IN ('tp', 'total_precipitation')][1] AS rain,
           [r FOR r IN readings
            IF r.var_name IN ('ssrd', 'surface_solar_radiation_downwards')][1] AS sun,
           [r FOR r IN readings
            IF r.var_name IN ('swvl1', 'volumetric_soil_water_layer_1')][1] AS soil
    FROM weather_imports
)
SELECT import_id, file_id, axis.axis_ts AS valid_time,
       nullif(place[1].var_value, 'NaN') AS lat, nullif(place[2].var_value, 'NaN') AS lon,
       nullif(heat.var_value, 'NaN') - 273.15e0 AS temperature_2m,
       nullif(rain.var_value, 'NaN') * 1000 AS precipitation,
       nullif(sun.var_value, 'NaN') AS shortwave_radiation,
       nullif(soil.var_value, 'NaN') AS soil_moisture_0_to_7cm,
       rain IS NOT NULL AS has_rain
FROM entries
WHERE axis.axis_ts IS NOT NULL AND coalesce(heat, rain, sun, soil) IS NOT NULL
