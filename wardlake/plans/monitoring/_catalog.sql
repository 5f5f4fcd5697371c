SELECT endpoint AS table_id, doc,
       TRY_CAST(coalesce(doc ->> 'modified', doc ->> 'created') AS TIMESTAMPTZ) AT TIME ZONE 'America/Sao_Paulo'
           AS last_updated,
       coalesce(last_updated::DATE = DATE '2026-02-10', false) AS fresh
FROM {{_documents}}
WHERE feed = 'catalog' AND json_type(doc) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, response_id DESC) = 1
