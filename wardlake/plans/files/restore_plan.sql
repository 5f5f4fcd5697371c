WITH named AS (
    SELECT file_path, 'units' AS backup_type,
           regexp_extract(lower(split_part(file_path, '/', -1)), '^([a-z_]+_(\d+))_(\d{8}_\d{6})(?:_old)?\.bak$',
                          ['database_name', 'cnes', 'taken']) AS name
    FROM landed_files WHERE starts_with(file_path, 'restore/units/')
    UNION ALL
    SELECT file_path, 'vaccine',
           regexp_extract(lower(split_part(file_path, '/', -1)), '^(vaccine_historic)()_(\d{8}_\d{6})\.bak$',
                          ['database_name', 'cnes', 'taken'])
    FROM landed_files WHERE starts_with(file_path, 'restore/vaccine/')
), winners AS (
    SELECT file_path, backup_type, nullif(name.cnes, '') AS cnes, name.database_name
    FROM named
    WHERE name.taken <> ''
    QUALIFY row_number() OVER (PARTITION BY backup_type, name.cnes ORDER BY name.taken DESC, file_path) = 1
)
SELECT *, row_number() OVER (PARTITION BY backup_type ORDER BY file_path)::INT AS position FROM winners
