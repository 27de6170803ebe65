SELECT obs_date, cloud_limit,
       count(DISTINCT scene_id) FILTER (cloud_pct < cloud_limit) AS scenes,
       count(DISTINCT (lon, lat)) FILTER (cloud_pct < cloud_limit AND ndvi IS NOT NULL) AS covered,
       covered / count(DISTINCT (lon, lat)) AS coverage
FROM (SELECT *, unnest([5, 10, 20, 30, 50, 100]) AS cloud_limit FROM {{indexed_pixels}})
GROUP BY obs_date, cloud_limit
