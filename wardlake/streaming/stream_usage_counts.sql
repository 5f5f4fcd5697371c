SELECT time_bucket(INTERVAL 30 MINUTE, created_at) AS window_start, tipo_evento, resultado, page, count(*) AS events
FROM {{_paged_events}}
GROUP BY ALL
