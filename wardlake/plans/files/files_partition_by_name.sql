WITH files AS (
    SELECT file_path FROM landed_files WHERE ends_with(file_path, '.csv') AND payload IS NOT NULL
)
SELECT *, partition_folder IS NOT NULL AS placed
FROM (
    SELECT file_path, 'day' AS level,
           strftime(try_strptime(regexp_extract(file_path, '\d{4}-\d\d-\d\d'), '%Y-%m-%d'),
                    'ano_particao=%Y/mes_particao=%m/data_particao=%Y-%m-%d') AS partition_folder
    FROM files
    UNION ALL
    SELECT file_path, 'month',
           strftime(try_strptime(regexp_extract(file_path, '\d{4}-\d\d'), '%Y-%m'), 'ano_particao=%Y/mes_particao=%m')
    FROM files
)
