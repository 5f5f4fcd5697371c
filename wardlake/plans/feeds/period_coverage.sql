WITH responses AS (
    SELECT * FROM {{_documents}} WHERE feed = 'period'
), pages AS (
    SELECT call_id, page_no, nullif(json_type(doc, '$.resultado'), 'NULL') AS kind,
           TRY_CAST(doc ->> '$.resultado.pageCount' AS INT) AS announced
    FROM responses
    WHERE status_code = 200
    QUALIFY row_number() OVER (PARTITION BY call_id, page_no ORDER BY fetched_at DESC, response_id DESC) = 1
), complete AS (
    SELECT call_id FROM pages AS opening
    WHERE page_no = 1 AND (kind = 'ARRAY' OR announced <= (
        SELECT count(kind) FROM pages WHERE call_id = opening.call_id AND page_no BETWEEN 1 AND opening.announced))
), grid AS (
    SELECT DISTINCT endpoint, unnest(range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 MONTH)) AS month
        FROM responses
)
SELECT grid.endpoint, strftime(month, '%m/%Y') AS period, count(DISTINCT call_id) AS calls,
       count(DISTINCT call_id) FILTER (call_id IN (SELECT call_id FROM complete)) AS complete_calls,
       month <= DATE '2026-02-01' AS due
FROM grid LEFT JOIN responses ON responses.endpoint = grid.endpoint AND date_trunc('month', range_start) = month
GROUP BY grid.endpoint, month
