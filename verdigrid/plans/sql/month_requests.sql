SELECT area_id, month_start, (month_start + INTERVAL 1 MONTH)::DATE AS next_month,
       least(last_day(month_start), end_date) AS month_end,
       [printf('%02d', d) FOR d IN generate_series(1, day(month_end))] AS day_list,
       north, west, south, east
FROM {{area_months}}
JOIN (SELECT area_id, max(lat) AS north, min(lon) AS west, min(lat) AS south, max(lon) AS east
      FROM {{grid_cells}} GROUP BY area_id) USING (area_id)
