WITH pages AS (
    SELECT call_id, page_no, doc,
           len(list_filter(json_extract(doc, '$.hits.hits[*]._source'), lambda hit: len(json_keys(hit)) > 0)) AS hits
    FROM {{_documents}}
    WHERE feed = 'search' AND doc IS NOT NULL AND (doc -> '$.timed_out')::VARCHAR IS DISTINCT FROM 'true'
    QUALIFY row_number() OVER (PARTITION BY call_id, page_no ORDER BY fetched_at DESC, response_id DESC) = 1
), calls AS (
    SELECT call_id, count(page_no) AS pages, coalesce(sum(hits), 0)::BIGINT AS received,
           max(TRY_CAST(doc ->> '$.hits.total.value' AS BIGINT))
               FILTER (page_no = 1 AND (doc ->> '$.hits.total.relation') = 'eq') AS reported,
           bool_or(TRY_CAST(doc ->> '$._shards.failed' AS INT) > 0
               OR TRY_CAST(doc ->> '$._shards.skipped' AS INT) > 0) AS partial
    FROM (SELECT DISTINCT call_id FROM api_responses WHERE feed = 'search') LEFT JOIN pages USING (call_id)
    GROUP BY ALL
)
SELECT call_id, pages, received, reported,
       CASE WHEN partial THEN 'shards' WHEN reported IS NULL THEN 'no_total'
            WHEN 20 * abs(received - reported) > reported THEN 'mismatch'
            WHEN reported = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM calls
