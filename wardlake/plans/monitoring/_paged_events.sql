SELECT *, CASE WHEN json_type(parameters, '$.params[0].page') NOT IN ('ARRAY', 'OBJECT')
               THEN parameters ->> '$.params[0].page' END AS page
FROM (
    -- Page numbers are quoted first, so that they keep the digits that they were written with.
    SELECT *, CASE WHEN json_valid(parametros_adicionais)
                   THEN regexp_replace(parametros_adicionais, '("page":\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
              END::JSON AS parameters
    FROM usage_events
)
