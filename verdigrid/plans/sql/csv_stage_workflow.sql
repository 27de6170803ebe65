WITH loaded AS (
    SELECT r.*, string_split(regexp_replace(h.line_text, '\r$', ''), ',') AS header
    FROM {{stage_csv_load}} r JOIN stage_lines h ON h.file_id = r.file_id AND h.line_no = 1
), index_readings AS (
    SELECT cell_id, obs_date, lon, lat, ndvi, msi
    FROM loaded WHERE list_has_any(header, ['NDVI', 'MSI'])
), cell_weather AS (
    SELECT * EXCLUDE (ndvi, msi)
    FROM loaded
    WHERE list_has_any(header, ['temperature_2m', 'precipitation', 'shortwave_radiation'])
), panel AS (SELECT 0 AS area_id, * FROM {{merge_stage}})
SELECT * EXCLUDE (area_id) FROM {{panel_features}}
