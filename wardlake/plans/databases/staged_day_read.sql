SELECT row_id::VARCHAR AS row_id, coalesce(situacao, '') AS situacao, coalesce(queixa, '') AS queixa
FROM visit_records
WHERE created_at::DATE = DATE '2026-02-10'
