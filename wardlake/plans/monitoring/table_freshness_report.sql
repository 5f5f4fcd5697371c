SELECT table_id, last_updated, fresh,
       CASE WHEN fresh THEN [] ELSE list_sort(list_distinct(json_extract_string(doc, '$.affected_projects[*]'))) END
           AS affected_projects
FROM {{_catalog}}
