SELECT *, coalesce(days_old > CASE provider WHEN 'cedro' THEN 8 ELSE 1 END, true) AS stale
FROM (
    SELECT coalesce(prontuario.fornecedor, '?') AS provider,
           max(entrada_datahora) AS last_episode,
           floor((epoch_us(TIMESTAMP '2026-02-10 18:00:00') - epoch_us(last_episode)) / 86400e6)::BIGINT AS days_old
    FROM episodes
    GROUP BY 1
)
