WITH lines AS (
    SELECT file_id, line_no, string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields
    FROM stage_lines
), mapped AS (
    SELECT file_id, l.line_no,
           l.fields[list_position(h.fields, 'cell_id')] AS cell_id,
           l.fields[list_position(h.fields, 'date')] AS stamp,
           [nullif(nullif(l.fields[list_position(h.fields, name)], ''), 'nan')
            FOR name IN ['lon', 'lat', 'NDVI', 'MSI', 'temperature_2m', 'precipitation',
                         'shortwave_radiation', 'soil_moisture_0_to_7cm']] AS texts,
           try_cast(texts AS DOUBLE[]) AS numbers
    FROM lines l JOIN lines h USING (file_id)
    WHERE h.line_no = 1 AND l.fields != h.fields AND len(l.fields) = len(h.fields)
)
SELECT file_id, line_no, cell_id, try_cast(stamp[:10] AS DATE) AS obs_date,
       numbers[1] AS lon, numbers[2] AS lat, numbers[3] AS ndvi, numbers[4] AS msi,
       numbers[5] AS temperature_2m, numbers[6] AS precipitation,
       numbers[7] AS shortwave_radiation, numbers[8] AS soil_moisture_0_to_7cm
FROM mapped
WHERE cell_id != '' AND obs_date IS NOT NULL
  AND regexp_full_match(stamp, '\d{4}-\d{2}-\d{2}( 00:00:00)?')
  AND len([t FOR t IN texts
           IF NOT regexp_full_match(t, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')]) = 0
