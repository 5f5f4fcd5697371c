SELECT *, weekly_path IS NOT NULL AND weekly_path NOT IN (SELECT file_path FROM landed_files) AS needs_copy
FROM (
    SELECT file_path, modified_at < TIMESTAMPTZ '2025-11-12 21:00:00Z' AS expired,
           CASE WHEN isodow(modified_at AT TIME ZONE 'America/Sao_Paulo') = 1
                THEN 'mysql/weekly/' || regexp_replace(split_part(file_path, '/', -1), '^daily',
                    'weekly') END AS weekly_path
    FROM landed_files
    WHERE starts_with(file_path, 'mysql/daily/')
)
