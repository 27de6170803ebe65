-- The distinct cells of the delivered satellite table.
SELECT cell_id, lon, lat, count(*) AS readings
FROM index_readings
WHERE cell_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
GROUP BY ALL
