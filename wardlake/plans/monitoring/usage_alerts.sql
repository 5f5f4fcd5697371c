WITH checks AS {{_usage_checks}}, seen AS (
    SELECT * FROM checks JOIN usage_events ON created_at >= since AND created_at < check_at
)
SELECT check_at, 'dev_login' AS alert, tipo_evento, count(*) AS events
FROM seen
WHERE regexp_matches(tipo_evento, '^(Login|Termos|Dados do usuário)') AND contains(tipo_evento, 'desenvolvimento')
GROUP BY ALL
UNION ALL
SELECT check_at, 'http_500', tipo_evento, count(*)
FROM seen
WHERE resultado = '500' AND NOT starts_with(tipo_evento, '(')
GROUP BY ALL
UNION ALL
SELECT check_at, 'no_consultation', '', 0
FROM checks
WHERE check_at NOT IN (SELECT check_at FROM seen WHERE resultado = '200' AND tipo_evento ILIKE 'consulta%')
