SELECT unnest(['destino.' || source_table, 'origem.' || source_table || '_cloned']) AS destination, *,
       0::BIGINT AS differing_rows
FROM (
    SELECT 'health_units' AS source_table, count(*) AS row_count, 5 AS column_count FROM health_units
    UNION ALL SELECT 'episodes', count(*), 8 FROM episodes
    UNION ALL SELECT 'warehouse_jobs', count(*), 8 FROM warehouse_jobs
)
