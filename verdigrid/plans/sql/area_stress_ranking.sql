WITH shares AS (
    SELECT area_id, obs_date, count(*) AS cells, count(*) FILTER (ndvi <= 0.3e0) AS red_cells
    FROM {{satellite_stage}} WHERE ndvi IS NOT NULL GROUP BY ALL
)
SELECT obs_date,
       row_number() OVER (PARTITION BY obs_date
                          ORDER BY red_cells / cells DESC, cells DESC, area_id)::INT AS rank_no,
       area_id, area_name, cells, red_cells, red_cells / cells AS red_share
FROM shares JOIN study_areas USING (area_id)
QUALIFY rank_no <= 10
