-- The pairs that take part in the merge, with their indices clipped.
SELECT * REPLACE (CASE WHEN ndvi IS NOT NULL THEN least(greatest(ndvi, -1), 1) END AS ndvi,
                  CASE WHEN msi IS NOT NULL THEN least(greatest(msi, 0), 10) END AS msi),
       ndvi AS raw_ndvi, msi AS raw_msi
FROM {{outer_merge}}
WHERE cell_id IS NOT NULL AND obs_date IS NOT NULL AND coalesce(ndvi, msi) IS NOT NULL
