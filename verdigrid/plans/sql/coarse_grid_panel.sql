SELECT split_part(cell_id, '_', 2)::INT // 5 AS block_row,
       split_part(cell_id, '_', 3)::INT // 5 AS block_col, obs_date, count(*) AS cells,
       avg(COLUMNS(* EXCLUDE (cell_id, obs_date)))
FROM {{archive_rows}}
WHERE regexp_full_match(cell_id, 'cell(_(0|[1-9][0-9]{0,8})){2}')
GROUP BY 1, 2, 3
