SELECT payload_id, cell_id, status,
       CASE WHEN status = 'ok' THEN len(dates) END::INT AS day_count,
       CASE WHEN status = 'ok' THEN 3 - list_count(series) END::INT AS absent_variables
FROM {{judged_payloads}}
