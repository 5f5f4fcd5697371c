-- For each run: the models that it builds, and the arrival times that the visits, the days and the totals then reflect.
WITH times(time_no, until) AS (
    VALUES (1, TIMESTAMP '2026-01-01 00:00'), (2, TIMESTAMP '2026-01-17 06:30'), (3, TIMESTAMP '2026-02-10 18:00')
), runs(run_no, selected, visits_at, days_at, totals_at) AS (
    VALUES (1, ['versions', 'visits', 'units', 'area_days', 'area_totals'], 1, 1, 1),
           (2, ['versions', 'visits'], 2, 1, 1),
           (3, ['area_days'], 2, 2, 1),
           (4, ['versions', 'visits', 'area_days', 'area_totals'], 3, 3, 3)
), versions AS (
    SELECT DISTINCT time_no, visit_records.* FROM times JOIN visit_records ON received_at <= until
), visits AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY time_no, id ORDER BY created_at DESC, row_id DESC) = 1
), area_days AS (
    SELECT time_no, area_programatica, created_at::DATE, count(*) AS n
    FROM visits JOIN health_units USING (id_cnes)
    GROUP BY ALL
), stored(run_no, model_name, n) AS (
    SELECT run_no, 'versions', NULL FROM runs JOIN versions ON time_no = visits_at
    UNION ALL SELECT run_no, 'visits', NULL FROM runs JOIN visits ON time_no = visits_at
    UNION ALL SELECT run_no, 'units', NULL FROM runs, health_units
    UNION ALL SELECT run_no, 'area_days', n FROM runs JOIN area_days ON time_no = days_at
    UNION ALL SELECT run_no, 'area_totals', sum(n) FROM runs JOIN area_days ON time_no = totals_at
    GROUP BY run_no, area_programatica
)
SELECT run_no, model_name, model_name IN selected AS built, count(stored.run_no) AS row_count,
       sum(n)::BIGINT AS visit_total
FROM (SELECT *, unnest(['versions', 'visits', 'units', 'area_days', 'area_totals']) AS model_name FROM runs)
LEFT JOIN stored USING (run_no, model_name)
GROUP BY ALL
