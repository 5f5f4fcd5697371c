WITH RECURSIVE entries AS (
    SELECT DISTINCT parent, entry ->> 'id' AS id, entry ->> 'name' AS name,
           (entry ->> 'mimeType') IS NOT DISTINCT FROM 'folder' AS is_folder,
           TRY_CAST(entry ->> 'modifiedTime' AS TIMESTAMPTZ) AS modified
    FROM (SELECT endpoint AS parent, unnest(json_extract(doc, '$.files[*]')) AS entry
        FROM {{_documents}} WHERE feed = 'drive')
    WHERE (entry -> 'trashed')::VARCHAR IS DISTINCT FROM 'true' AND id IS NOT NULL AND name IS NOT NULL
), folders AS (
    SELECT ['root'] AS ids, 'root' AS path
    UNION ALL
    SELECT list_append(ids, id), path || '/' || name
    FROM folders JOIN entries ON parent = ids[-1]
    WHERE is_folder AND NOT list_contains(ids, id)
)
SELECT id AS file_id, path || '/' || name AS relative_path, min(len(ids) - 1)::INT AS depth
FROM folders JOIN entries ON parent = ids[-1]
WHERE NOT is_folder AND modified >= TIMESTAMPTZ '2026-02-01 00:00:00Z' AND modified < TIMESTAMPTZ '2026-02-11 00:00:00Z'
GROUP BY ALL
