WITH panel AS (SELECT 0 AS area_id, * FROM {{archive_rows}})
SELECT * EXCLUDE (area_id) FROM {{panel_features}}
