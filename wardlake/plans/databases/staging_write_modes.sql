WITH held AS (
    SELECT unnest([1, 2]) AS step, created_at FROM visit_records WHERE created_at < TIMESTAMP '2026-01-01'
    UNION ALL SELECT 2, created_at FROM visit_records
    UNION ALL SELECT unnest([3, 4, 5, 6]), created_at FROM visit_records WHERE created_at >= TIMESTAMP '2026-02-01'
)
SELECT unnest(['csv', 'parquet']) AS file_format, *
FROM (
    SELECT step, strftime(created_at, 'ano_particao=%Y/mes_particao=%m/data_particao=%Y-%m-%d') AS partition_folder,
           count(*) AS row_count
    FROM held
    GROUP BY ALL
)
