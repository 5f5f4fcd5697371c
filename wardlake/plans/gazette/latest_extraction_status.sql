SELECT data_publicacao, tipo_diario, extracao_sucesso, updated_at, count(*) OVER same_type AS tries
FROM status_ledger
WINDOW same_type AS (PARTITION BY data_publicacao, tipo_diario)
QUALIFY row_number() OVER (same_type ORDER BY updated_at DESC, extracao_sucesso NULLS LAST) = 1
