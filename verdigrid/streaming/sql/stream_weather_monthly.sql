SELECT * FROM {{point_months}}
