SELECT area_id, scene_id, min(sensed_at)::DATE AS sensed_on, min(cloud_pct) AS cloud_pct,
       count(*) AS pixels
FROM study_areas
JOIN {{indexed_pixels}} ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
WHERE sensed_at >= start_date AND sensed_at < end_date
  AND cloud_pct < coalesce(if(isnan(cloud_cover_max), NULL, cloud_cover_max), 20)
GROUP BY ALL
