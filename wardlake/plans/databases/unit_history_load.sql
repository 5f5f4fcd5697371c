WITH units AS (
    SELECT id_cnes, 'unit_historic_' || id_cnes AS database_name,
           (SELECT count(*) FROM visit_records WHERE visit_records.id_cnes = health_units.id_cnes) AS source_rows,
           EXISTS (
               SELECT 1 FROM landed_files
               WHERE starts_with(file_path, 'restore/units/')
                 AND starts_with(lower(split_part(file_path, '/', -1)), lower('unit_historic_' || id_cnes || '_'))
           ) AS restored
    FROM health_units
    WHERE prontuario_versao = 'aurora' AND prontuario_episodio_tem_dado = 'sim'
)
SELECT id_cnes, database_name,
       CASE WHEN NOT restored THEN 'failed' WHEN source_rows = 0 THEN 'empty' ELSE 'success' END AS status,
       CASE WHEN restored THEN source_rows ELSE 0 END AS table_rows
FROM units
