-- For each run: the status of each model in order, and which of the two edits the stored tables then reflect.
WITH runs(run_no, statuses, visits_edited, units_edited, areas_of_edited_units) AS (
    VALUES (1, ['success', 'success', 'success', 'success', 'success'], false, false, false),
           (2, ['unchanged', 'unchanged', 'unchanged', 'unchanged', 'unchanged'], false, false, false),
           (3, ['unchanged', 'success', 'unchanged', 'success', 'success'], true, false, false),
           (4, ['unchanged', 'unchanged', 'success', 'error', 'skipped'], true, true, false),
           (5, ['unchanged', 'unchanged', 'success', 'success', 'success'], true, true, true)
), versions AS (
    SELECT DISTINCT * FROM visit_records WHERE received_at <= TIMESTAMP '2026-02-10 18:00'
), visits AS (
    FROM runs, (FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, row_id DESC) = 1)
    WHERE NOT visits_edited OR situacao IS DISTINCT FROM 'cancelado'
), area_days AS (
    SELECT run_no, area_programatica, created_at::DATE, count(*) AS n
    FROM visits JOIN health_units USING (id_cnes)
    WHERE NOT areas_of_edited_units OR prontuario_episodio_tem_dado = 'sim'
    GROUP BY ALL
), stored(run_no, model_name, n) AS (
    SELECT run_no, 'versions', NULL FROM runs, versions
    UNION ALL SELECT run_no, 'visits', NULL FROM visits
    UNION ALL SELECT run_no, 'units', NULL FROM runs, health_units
    WHERE NOT units_edited OR prontuario_episodio_tem_dado = 'sim'
    UNION ALL SELECT run_no, 'area_days', n FROM area_days
    UNION ALL SELECT run_no, 'area_totals', sum(n) FROM area_days GROUP BY run_no, area_programatica
)
SELECT run_no, model_name, status, count(stored.run_no) AS row_count, sum(n)::BIGINT AS visit_total
FROM (
    SELECT run_no, unnest(['versions', 'visits', 'units', 'area_days', 'area_totals']) AS model_name,
           unnest(statuses) AS status
    FROM runs
)
LEFT JOIN stored USING (run_no, model_name)
GROUP BY ALL
