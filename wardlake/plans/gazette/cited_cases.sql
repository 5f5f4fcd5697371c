WITH citations AS (
    SELECT data_publicacao, regexp_extract(voto, '(\d+)(/\d+/\d{4})', ['head', 'tail']) AS cited FROM digest_entries
), pages AS (
    SELECT page_key, status_code FROM portal_pages WHERE page_kind = 'case'
    QUALIFY row_number() OVER (PARTITION BY page_key ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT *, processo_id IN (SELECT page_key FROM pages WHERE status_code = 200) AS fetched
FROM (
    SELECT data_publicacao, lpad(cited.head, greatest(length(cited.head), 3)::INT, '0') || cited.tail AS processo_id,
           count(*) AS citations
    FROM citations
    WHERE cited.head <> ''
    GROUP BY ALL
)
