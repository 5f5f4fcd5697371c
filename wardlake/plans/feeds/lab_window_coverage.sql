WITH grid AS (
    SELECT window_start, unnest(['10', '21', '22', '31', '32', '33', '40', '51', '52']) AS area
    FROM range(TIMESTAMP '2025-12-22', TIMESTAMP '2026-02-10', INTERVAL 90 MINUTE) AS windows(window_start)
), batches AS (
    SELECT range_start AS window_start, area,
           coalesce(len(json_keys(doc, '$.lote')) > 0 AND coalesce(doc ->> '$.lote.status', '200') IN ('200', '501'),
               false) AS ok
    FROM {{_documents}}
    WHERE feed = 'lab'
)
SELECT window_start, area, window_start + INTERVAL 5399 SECOND AS window_end,
       CASE area WHEN '52' THEN 'lab_b' ELSE 'lab_a' END AS provider,
       count(ok) AS fetches, count(*) FILTER (ok) AS accepted,
       CASE WHEN fetches = 0 THEN 'missing' WHEN accepted = 0 THEN 'failed' ELSE 'loaded' END AS status
FROM grid LEFT JOIN batches USING (window_start, area)
GROUP BY window_start, area
