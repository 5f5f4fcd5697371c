WITH expected AS (
    SELECT area_programatica AS area, id_cnes,
           (SELECT count(*) FROM api_responses r WHERE r.feed = 'unit' AND r.id_cnes = u.id_cnes) AS asked
    FROM health_units u
    WHERE prontuario_versao = 'aurora' AND area_programatica IS NOT NULL
)
SELECT area, list(id_cnes ORDER BY id_cnes) AS units, sum(asked)::BIGINT AS requests,
       coalesce(list(id_cnes ORDER BY id_cnes) FILTER (asked = 0), []) AS never_asked
FROM expected
GROUP BY area
