-- The entry that counts for each cell and day.
SELECT * FROM {{daily_weather_rows}}
QUALIFY row_number() OVER (PARTITION BY cell_id, obs_date ORDER BY payload_id DESC, day_no DESC) = 1
