WITH grid AS (
    SELECT data_publicacao, unnest(['dou', 'dorj']) AS family
    FROM (SELECT data_publicacao FROM status_ledger UNION SELECT data_publicacao FROM digest_entries)
)
SELECT grid.data_publicacao, family, count(*) FILTER (extracao_sucesso) AS succeeded,
       count(*) FILTER (NOT extracao_sucesso) AS failed, succeeded > 0 AND failed = 0 AS ok
FROM grid
LEFT JOIN {{latest_extraction_status}} AS latest
       ON latest.data_publicacao = grid.data_publicacao
           AND starts_with(lower(trim(tipo_diario, {{_white_space}})), family)
GROUP BY grid.data_publicacao, family
