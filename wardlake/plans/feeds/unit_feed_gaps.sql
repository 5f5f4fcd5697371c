WITH due AS (
    SELECT area_programatica AS area, id_cnes, endpoint, day::DATE AS target_date
    FROM health_units,
         unnest(['posicao', 'movimento', 'vacina', 'condicao']) AS endpoints(endpoint),
         generate_series(DATE '2025-12-22', DATE '2026-02-09', INTERVAL 1 DAY) AS days(day)
    WHERE prontuario_versao = 'aurora' AND area_programatica IS NOT NULL
), sent AS (
    SELECT DISTINCT id_cnes, endpoint, target_date, success FROM {{_unit_requests}} WHERE success
)
SELECT area, endpoint, target_date, count(*) AS expected, count(success) AS delivered,
       coalesce(list(id_cnes ORDER BY id_cnes) FILTER (success IS NULL), []) AS missing_units
FROM due LEFT JOIN sent USING (id_cnes, endpoint, target_date)
GROUP BY ALL
