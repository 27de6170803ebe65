-- Every daily reply with its status, its dates and its three series.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM daily_payloads
), members AS (
    SELECT *, json_extract_string(document, '$.daily.time[*]') AS dates,
           [nullif(json_extract(document, '$.daily.' || name), 'null')
            FOR name IN ['temperature_2m_max', 'precipitation_sum', 'shortwave_radiation_sum']
           ] AS series
    FROM documents
)
SELECT *,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
            WHEN json_type(document, '$.daily.time') IS DISTINCT FROM 'ARRAY'
              OR len([d FOR d IN dates IF try_cast(d AS DATE)::VARCHAR = d]) < len(dates)
                THEN 'bad_time'
            WHEN len([s FOR s IN series IF json_type(s) != 'ARRAY'
                                        OR json_array_length(s) != len(dates)
                                        OR NOT regexp_full_match(s, '\[([-+.,0-9eE]|null)*\]')]) > 0
                THEN 'bad_series'
            WHEN len(dates) = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM members
