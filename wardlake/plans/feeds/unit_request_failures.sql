SELECT response_id, endpoint, target_date,
       row_number() OVER (PARTITION BY endpoint, target_date ORDER BY area NULLS LAST, fetched_at,
           response_id) AS position,
       area, id_cnes, fetched_at, result
FROM {{_unit_requests}}
WHERE NOT success
