WITH flat AS (
    SELECT data_particao, episode_id, coalesce(cid.id, '?') AS code,
           CASE WHEN trim(paciente.cpf, {{_white_space}}) <> '' THEN paciente.cpf END AS person,
           CASE WHEN trim(cid.descricao, {{_white_space}}) <> '' THEN cid.descricao END AS text
    FROM episodes
), counted AS (
    SELECT data_particao, code, count(*) AS episodes, count(DISTINCT person) AS people,
           count(*) - count(person) AS unidentified,
           first(text ORDER BY len(regexp_extract_all(lower(text), '[çãáàéõóíú]')) DESC, episode_id, text)
               FILTER (text IS NOT NULL) AS best
    FROM flat
    GROUP BY ALL
), ranges AS (
    SELECT unnest(['W20–W49', 'W50–W64', 'X00–X09', 'X40–X49', 'X50–X57', 'X58–X59', 'X60–X84', 'X85–Y09', 'Y10–Y34',
                   'Y35–Y36', 'Y40–Y84', 'Y85–Y89']) AS name
)
SELECT data_particao, code, coalesce(name, '?') AS code_group,
       regexp_replace(
           replace(regexp_replace(replace(coalesce(best, '(CID sem descrição)'), '|', ''), '\[[^\]]+\]', '', 'g'),
               'ü', 'u'),
           '[' || {{_white_space}} || ']{2,}', ' ', 'g') AS description,
       episodes, people, unidentified
FROM counted
LEFT JOIN ranges ON code >= left(name, 3) AND (code <= right(name, 3) OR starts_with(code, right(name, 3)))
