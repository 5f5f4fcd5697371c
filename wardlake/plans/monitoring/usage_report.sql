WITH checks AS {{_usage_checks}}, counted AS (
    SELECT check_at, tipo_evento, resultado, page, interval_minutes,
           count(*) FILTER (created_at >= since) AS events, count(*) AS in_week
    FROM checks JOIN {{_paged_events}} ON created_at >= check_at - INTERVAL 7 DAY AND created_at < check_at
    GROUP BY ALL
), people AS (
    SELECT check_at, count(DISTINCT autor_cpf) AS users
    FROM checks JOIN usage_events ON created_at >= since AND created_at < check_at
    GROUP BY ALL
)
SELECT check_at, tipo_evento, resultado, page, interval_minutes,
       CASE WHEN regexp_matches(tipo_evento, '^(Login|Termos|Dados do usuário)') THEN 'access'
            WHEN regexp_matches(tipo_evento, '^(Busca|Consulta)') THEN 'use' ELSE 'others' END AS section,
       events, users, in_week / CASE interval_minutes WHEN 30 THEN 126 ELSE 63 END AS weekly_average
FROM counted JOIN people USING (check_at)
WHERE events > 0
