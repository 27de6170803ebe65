WITH heads AS (
    SELECT *, hex(first_bytes) AS head,
           lower(regexp_replace(first_bytes::VARCHAR, '\\x..', '?', 'g')) AS text
    FROM weather_downloads
)
SELECT download_id, sector_id, month_start,
       CASE WHEN error_text ILIKE '%cost limits exceeded%' OR error_text ILIKE '%too large%'
                THEN 'too_large'
            WHEN error_text IS NOT NULL OR file_bytes IS NULL OR head IS NULL THEN 'failed'
            WHEN file_bytes <= 0 THEN 'empty'
            WHEN head ^@ hex('PK') THEN 'zip'
            WHEN head ^@ hex('CDF') OR head ^@ concat('89', hex('HDF')) THEN 'netcdf'
            WHEN file_bytes < 1000 AND regexp_matches(text, '<html|<!doctype|error')
                THEN 'error_page'
            ELSE 'corrupt' END AS status,
       status IN ('zip', 'netcdf') AS usable
FROM heads
