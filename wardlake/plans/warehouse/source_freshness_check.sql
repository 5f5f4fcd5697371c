WITH loads(source_name, loaded) AS (
    SELECT 'visit_records', received_at FROM visit_records
    UNION ALL SELECT 'usage_events', created_at FROM usage_events
    UNION ALL SELECT 'api/' || feed, CASE WHEN status_code = 200 THEN fetched_at END FROM api_responses
    UNION ALL SELECT 'portal/' || page_kind, CASE WHEN status_code = 200 THEN fetched_at END FROM portal_pages
    UNION ALL SELECT 'files/' || split_part(file_path, '/', 1),
                     timezone('America/Sao_Paulo', timezone('UTC', make_timestamp(epoch_us(modified_at))))
              FROM landed_files
    UNION ALL VALUES ('visit_records', NULL), ('usage_events', NULL)
), newest AS (
    SELECT check_at, source_name, max(loaded) FILTER (loaded <= check_at) AS last_loaded
    FROM loads, generate_series(TIMESTAMP '2025-12-22 06:30', TIMESTAMP '2026-02-10 06:30', INTERVAL 1 DAY) t(check_at)
    GROUP BY ALL
), graded AS (
    SELECT *, (epoch_us(check_at) - epoch_us(last_loaded)) // 1000000 AS age_seconds,
           contains(source_name, '/') AS daily,
           CASE WHEN age_seconds IS NULL OR age_seconds >= if(daily, 48, 12) * 3600 THEN 'error'
                WHEN age_seconds >= if(daily, 24, 1) * 3600 THEN 'warn' ELSE 'pass' END AS status
    FROM newest
)
SELECT * EXCLUDE daily,
       CASE status WHEN 'error' THEN if(daily, '>=2 day', '>=12 hour')
                   WHEN 'warn' THEN if(daily, '>=1 day', '>=1 hour') END AS criterion
FROM graded
