WITH files AS (
    SELECT file_path, size_bytes, string_split(file_path, '/') AS segments, string_split(segments[-1], '.') AS dotted,
           len(list_filter([1, 2, 3, 4], lambda power: size_bytes / pow(1024, power) > 0.95)) AS unit,
           round_even(size_bytes * 10 / pow(1024, unit), 0)::BIGINT AS tenths
    FROM landed_files
    WHERE modified_at >= TIMESTAMPTZ '2026-01-01 00:00:00Z' AND modified_at < TIMESTAMPTZ '2026-02-11 00:00:00Z'
)
SELECT file_path, segments[1] AS bucket, coalesce(array_to_string(segments[2:-2], '/'), '') AS folder,
       segments[-1] AS file_name,
       CASE WHEN len(dotted) > 1 THEN array_to_string(dotted[1:-2], '.') ELSE segments[-1] END AS stem,
       CASE WHEN len(dotted) > 1 THEN dotted[-1] ELSE '' END AS extension,
       size_bytes,
       CASE WHEN unit = 0 THEN greatest(size_bytes, 0) || ' B'
            ELSE format('{:,}.{} {}', tenths // 10, tenths % 10, ['KiB', 'MiB', 'GiB', 'TiB'][unit]) END AS size_label
FROM files
