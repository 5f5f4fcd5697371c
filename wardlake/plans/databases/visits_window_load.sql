SELECT coalesce(COLUMNS(*)::VARCHAR, '') AS '\0', '2026-02-10 18:00:00' AS datalake_loaded_at,
       '2026-02-10' AS data_particao
FROM (
    SELECT * RENAME (id AS gid)
    FROM visit_records
    WHERE created_at BETWEEN TIMESTAMP '2026-02-07 00:00:00' AND TIMESTAMP '2026-02-10 18:00:00'
)
