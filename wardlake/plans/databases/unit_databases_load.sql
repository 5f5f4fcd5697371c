WITH held(id_cnes, source_table) AS (
    SELECT id_cnes, 'VISITAS' FROM visit_records
    UNION ALL SELECT id_cnes, 'ENVIOS' FROM api_responses
    UNION ALL SELECT estabelecimento.id_cnes, 'EPISODIOS' FROM episodes
), asked AS (
    SELECT units.id_cnes, tables.source_table, database_name, status <> 'failed' AS restored,
           (SELECT count(*) FROM held WHERE held.id_cnes = units.id_cnes AND held.source_table = tables.source_table)
               AS source_rows
    FROM {{unit_history_load}} units, (VALUES ('VISITAS'), ('ENVIOS'), ('EPISODIOS')) tables(source_table)
), checked AS (
    SELECT *, CASE WHEN NOT restored THEN 'missing_database'
                   WHEN source_table = 'ENVIOS' AND source_rows = 0 THEN 'missing_table' END AS error_kind
    FROM asked
)
SELECT id_cnes, source_table, database_name, lower(source_table) AS target_table,
       CASE WHEN error_kind IS NOT NULL THEN 'failed' WHEN source_rows = 0 THEN 'empty' ELSE 'success' END AS status,
       error_kind, CASE WHEN restored THEN source_rows ELSE 0 END AS table_rows
FROM checked
