SELECT DISTINCT row_id, id AS gid, id_cnes, situacao, created_at, received_at, created_at::DATE AS data_particao
FROM visit_records
