WITH ranges(name, title) AS (
    VALUES ('W20–W49', 'Exposição a forças mecânicas inanimadas'),
           ('W50–W64', 'Exposição a forças mecânicas animadas'),
           ('X00–X09', 'Exposição à fumaça, ao fogo e às chamas'),
           ('X40–X49', 'Intoxicação acidental por e exposição a substâncias nocivas'),
           ('X50–X57', 'Excesso de esforços, viagens e privações'),
           ('X58–X59', 'Exposição acidental a outros fatores e aos não especificados'),
           ('X60–X84', 'Lesões autoprovocadas intencionalmente'),
           ('X85–Y09', 'Agressões'),
           ('Y10–Y34', 'Eventos cuja intenção é indeterminada'),
           ('Y35–Y36', 'Intervenções legais e operações de guerra'),
           ('Y40–Y84', 'Complicações de assistência médica e cirúrgica'),
           ('Y85–Y89', 'Sequelas de causas externas de morbidade e de mortalidade')
)
SELECT data_particao, coalesce(name, '?') AS code_group, coalesce(title, 'Grupo desconhecido') AS title,
       count(*) AS episodes, count(DISTINCT cid.id) AS codes
FROM episodes
LEFT JOIN ranges ON cid.id >= left(name, 3) AND left(cid.id, 3) <= right(name, 3)
GROUP BY ALL
