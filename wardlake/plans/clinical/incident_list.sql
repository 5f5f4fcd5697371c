WITH flat AS (
    SELECT data_particao, episode_id, cid.id AS code,
           CASE WHEN trim(paciente.cpf, {{_white_space}}) = '' THEN NULL
                WHEN length(paciente.cpf) = 11
                THEN paciente.cpf[1:3] || '.' || paciente.cpf[4:6] || '.' || paciente.cpf[7:9] || '-'
                    || paciente.cpf[10:11]
                ELSE paciente.cpf END AS cpf_shown,
           CASE WHEN trim(paciente.nome_social, {{_white_space}}) <> '' THEN paciente.nome_social
                WHEN trim(paciente.nome, {{_white_space}}) <> '' THEN paciente.nome
                ELSE coalesce('CPF ' || cpf_shown, 'Paciente não identificado') END AS person_label,
           (2026 - year(paciente.data_nascimento) - (strftime(paciente.data_nascimento, '%m%d') > '0210')::INT)::INT
               AS age,
           estabelecimento.id_cnes AS cnes, prontuario.id_prontuario_local AS record_id,
           entrada_datahora, saida_datahora, coalesce(paciente.nome_social, paciente.nome) AS sort_name
    FROM episodes
)
SELECT data_particao,
       row_number() OVER (
           PARTITION BY data_particao
           ORDER BY code NULLS FIRST, sort_name NULLS LAST, episode_id, person_label, cpf_shown NULLS FIRST,
                    age NULLS FIRST, cnes NULLS FIRST, record_id NULLS FIRST, entrada_datahora NULLS FIRST,
                    saida_datahora NULLS FIRST) AS position,
       episode_id, code, person_label, cpf_shown, age, cnes, record_id, entrada_datahora, saida_datahora
FROM flat
