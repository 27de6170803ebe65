SELECT sector_id, month_start, count(download_id) AS attempts,
       CASE WHEN attempts = 0 THEN 'never_requested' WHEN attempts < 3 THEN 'retry'
            ELSE 'given_up' END AS state
FROM (SELECT sector_id, unnest((SELECT list(month_start) FROM {{study_months}})) AS month_start
      FROM (SELECT DISTINCT sector_id FROM weather_downloads))
LEFT JOIN {{download_validation}} USING (sector_id, month_start)
GROUP BY sector_id, month_start
HAVING bool_or(usable) IS NOT TRUE
