WITH RECURSIVE lineage AS (
    SELECT table_id, unnest(json_extract_string(doc, '$.sources[*]')) AS source FROM {{_catalog}}
), reached(table_id, distance, nearest_stale) USING KEY (table_id) AS (
    SELECT table_id, 0, table_id FROM {{_catalog}} WHERE NOT fresh
    UNION ALL
    SELECT lineage.table_id, min(distance) + 1, min(nearest_stale)
    FROM reached JOIN lineage ON source = reached.table_id
    WHERE lineage.table_id NOT IN (SELECT table_id FROM recurring.reached)
    GROUP BY lineage.table_id
)
SELECT * FROM reached
