SELECT window_start, count(*) AS events, count(DISTINCT autor_cpf) AS users
FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, created_at) - to_minutes(unnest([0, 30])) AS window_start, autor_cpf
    FROM usage_events
)
GROUP BY ALL
