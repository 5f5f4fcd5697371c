WITH quotes AS (
    SELECT endpoint, fetched_at, response_id,
           CASE endpoint WHEN 'primary' THEN range_start::DATE ELSE TRY_CAST(doc ->> 'date' AS DATE) END AS quoted_on,
           CASE endpoint WHEN 'primary' THEN doc -> '$.value[0].cotacaoCompra' ELSE doc -> '$.usd.brl' END AS quote
    FROM {{_documents}}
    WHERE feed = 'fx' AND json_type(quote) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), days AS (
    SELECT (creation_time AT TIME ZONE 'America/Sao_Paulo')::DATE AS day FROM warehouse_jobs
    UNION SELECT (build_finished AT TIME ZONE 'America/Sao_Paulo')::DATE FROM model_results
    UNION SELECT DATE '2026-02-10'
)
SELECT day, coalesce(quote::DOUBLE, 5.0) AS rate, coalesce(endpoint, 'default') AS rate_source
FROM days LEFT JOIN quotes ON (endpoint = 'primary' AND quoted_on = day - 1)
    OR (endpoint = 'secondary' AND quoted_on <= day)
QUALIFY row_number() OVER (PARTITION BY day ORDER BY endpoint, quoted_on DESC, fetched_at DESC, response_id DESC) = 1
