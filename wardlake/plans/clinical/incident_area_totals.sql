SELECT data_particao, area, count(*) AS episodes, count(DISTINCT person) AS people,
       count(*) - count(person) AS unidentified, count(DISTINCT code) AS codes
FROM (
    SELECT data_particao, unnest([coalesce(area_programatica, '?'), 'ALL']) AS area, cid.id AS code,
           CASE WHEN trim(paciente.cpf, {{_white_space}}) <> '' THEN paciente.cpf END AS person
    FROM episodes LEFT JOIN health_units ON health_units.id_cnes = estabelecimento.id_cnes
)
GROUP BY ALL
