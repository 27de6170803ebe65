WITH stacked AS (
    SELECT cell_id, obs_date, unnest(['ndvi', 'msi']) AS variable, unnest([ndvi, msi]) AS delivered,
           unnest([least(greatest(ndvi, -1), 1), least(greatest(msi, 0), 10)]) AS limited
    FROM index_readings
    UNION ALL
    SELECT cell_id, obs_date, unnest(['temperature_2m', 'precipitation']),
           unnest([temperature_2m, precipitation]), unnest([temperature_2m, precipitation])
    FROM cell_weather
)
SELECT cell_id, obs_date, variable, delivered,
       CASE WHEN limited BETWEEN low - 1e-12 AND high + 1e-12 THEN limited END AS cleaned,
       if(cleaned IS NULL, 'masked', 'clipped') AS action
FROM stacked
SEMI JOIN {{clipped_pairs}} USING (cell_id, obs_date)
JOIN {{cleaning_audit}} USING (variable)
WHERE NOT isnan(delivered) AND cleaned IS DISTINCT FROM delivered
