WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint) AS total
    FROM (SELECT endpoint, id_cnes, target_date, unnest(json_extract(doc, '$[*]')) AS element
        FROM {{_unit_requests}} WHERE success)
    WHERE json_type(element) = 'OBJECT'
)
SELECT endpoint, member.key AS member_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS occurrences, count(*) / any_value(total) AS share, count(DISTINCT id_cnes) AS units,
       min(target_date) AS first_date, max(target_date) AS last_date
FROM objects, json_each(element) AS member
GROUP BY ALL
