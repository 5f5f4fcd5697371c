SELECT *, range_start::DATE AS target_date, coalesce(json_type(doc) = 'ARRAY', false) AS success,
       CASE WHEN status_code IS NULL AND error_text = 'timeout' THEN 'Timeout after 90 seconds'
            WHEN status_code IS NULL THEN 'Unexpected error: ' || coalesce(error_text, 'None')
            WHEN status_code = 200 THEN 'Unexpected error: unreadable body'
            ELSE 'Status Code ' || status_code || ': ' || coalesce(body, 'None') END AS result
FROM {{_documents}}
WHERE feed = 'unit'
