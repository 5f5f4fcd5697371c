WITH counted(table_name, test_kind, column_name, failures) AS (
    SELECT 'visit_records', 'unique', 'row_id', count(*)
    FROM (SELECT row_id FROM visit_records GROUP BY row_id HAVING count(row_id) > 1)
    UNION ALL SELECT 'visit_records', 'not_null', 'id_cnes', count(*) FROM visit_records WHERE id_cnes IS NULL
    UNION ALL SELECT 'visit_records', 'accepted', 'situacao', count(*) FROM visit_records
    WHERE situacao NOT IN ('aberto', 'em atendimento', 'alta', 'transferido', 'cancelado')
    UNION ALL SELECT 'visit_records', 'related', 'id_cnes', count(id_cnes)
    FROM visit_records ANTI JOIN health_units USING (id_cnes)
    UNION ALL SELECT 'episodes', 'not_null', 'cid.id', count(*) FROM episodes WHERE cid.id IS NULL
    UNION ALL SELECT 'episodes', 'related', 'paciente.cpf', count(paciente.cpf)
    FROM episodes ANTI JOIN visit_records ON paciente.cpf = visit_records.cpf
    UNION ALL SELECT 'episodes', 'ordered', 'saida_datahora', count(*) FROM episodes
    WHERE saida_datahora < entrada_datahora
    UNION ALL SELECT 'health_units', 'unique', 'id_cnes', count(*)
    FROM (SELECT id_cnes FROM health_units GROUP BY id_cnes HAVING count(id_cnes) > 1)
    UNION ALL SELECT 'health_units', 'accepted', 'prontuario_episodio_tem_dado', count(*) FROM health_units
    WHERE prontuario_episodio_tem_dado NOT IN ('sim', 'não')
    UNION ALL SELECT 'health_units', 'not_null', 'bairro', NULL
), graded AS (
    SELECT *, CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass'
                   WHEN test_kind IN ('accepted', 'ordered') THEN 'warn' ELSE 'fail' END AS status
    FROM counted
)
SELECT *, bool_or(status IN ('fail', 'error')) OVER () AS run_failed FROM graded
