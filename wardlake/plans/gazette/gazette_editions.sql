WITH indexes AS (
    SELECT page_key, status_code FROM portal_pages WHERE page_kind = 'index'
    QUALIFY row_number() OVER (PARTITION BY page_key ORDER BY fetched_at DESC, fetch_id DESC) = 1
), found AS (
    SELECT TRY_CAST(page_key AS DATE) AS do_data,
           unnest(json_extract_string(body, '$.aggregations.Edicoes.buckets[*].key')) AS do_id
    FROM portal_pages
    WHERE page_kind = 'editions' AND status_code = 200 AND json_valid(body)
)
SELECT DISTINCT do_data, do_id, do_id IN (SELECT page_key FROM indexes WHERE status_code = 200) AS indexed
FROM found
WHERE do_data IS NOT NULL AND do_id IS NOT NULL
