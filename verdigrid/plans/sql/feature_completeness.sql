WITH gaps AS (
    UNPIVOT (SELECT cell_id, obs_date,
                    COLUMNS(* EXCLUDE (cell_id, obs_date, lon, lat, ndvi, msi)) IS NULL AS "\0"
             FROM {{feature_stage}})
    ON COLUMNS(* EXCLUDE (cell_id, obs_date)) INTO NAME column_name VALUE is_missing
),
counted AS (
    SELECT *, count_if(is_missing) OVER (PARTITION BY cell_id, obs_date) AS gaps_in_row FROM gaps
)
SELECT column_name,
       count_if(is_missing)::BIGINT AS missing,
       missing / count(*) AS missing_share,
       count_if(is_missing AND gaps_in_row = 1)::BIGINT AS sole_cause
FROM counted
GROUP BY column_name
