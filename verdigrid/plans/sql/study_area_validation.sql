WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM {{grid_cells}} own WHERE own.area_id = area.area_id) AS cells,
           (SELECT count(*) FROM {{area_months}} own WHERE own.area_id = area.area_id) AS months
    FROM study_areas area
)
SELECT area_id, area_name,
       CASE WHEN NOT (min_lon < max_lon AND min_lat < max_lat) THEN 'bad_bounds'
            WHEN cells = 0 THEN 'bad_grid_size'
            WHEN end_date < start_date THEN 'bad_period'
            WHEN months = 0 THEN 'no_month_start'
            ELSE 'ok' END AS status,
       cells, months
FROM counted
