SELECT coalesce(COLUMNS(*)::VARCHAR, '') AS '\0', '2026-02-10 18:00:00' AS loaded_at, '2026-02-10' AS data_particao
FROM usage_events
