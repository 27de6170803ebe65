WITH stacked AS (
    SELECT obs_date, unnest(['ndvi', 'msi']) AS index_name, unnest([ndvi, msi]) AS amount,
           unnest([ndvi_color, msi_color]) AS own
    FROM {{colored_rows}}
)
SELECT obs_date, index_name, color, count(*) FILTER (own = color) AS cells,
       count(*) FILTER (own = color AND amount IS NULL) AS without_value, cells / count(*) AS share
FROM (SELECT *, unnest(['green', 'yellow', 'red']) AS color FROM stacked)
GROUP BY 1, 2, 3
