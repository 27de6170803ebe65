SELECT cell_id, min(obs_date) AS first_month, max(obs_date) AS last_month, count(*) AS month_count,
       min(ndvi) AS min_ndvi, coalesce(sum(precipitation), 0) AS precipitation,
       last_month = (SELECT max(obs_date) FROM cell_history) AS ongoing
FROM (SELECT *, obs_date - to_months(row_number() OVER (PARTITION BY cell_id ORDER BY obs_date))
                 AS run
      FROM {{archive_rows}} WHERE ndvi <= 0.3e0)
GROUP BY cell_id, run
