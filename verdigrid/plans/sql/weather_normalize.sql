SELECT * EXCLUDE (has_rain) FROM {{imported_readings}}
