WITH pairs AS (SELECT 0 AS area_id, * FROM {{clipped_pairs}})
SELECT * EXCLUDE (area_id) FROM {{cleaned_months}}
