-- The first days of months within each area's period.
SELECT area_id, end_date, moment::DATE AS month_start
FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS moment
      FROM study_areas)
WHERE day(moment) = 1
