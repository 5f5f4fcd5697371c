WITH typed AS (
    SELECT DISTINCT row_id, trim(data_nascimento, {{_white_space}}) AS text,
           coalesce(data_entrada::DATE, DATE '2026-02-10') AS check_in
    FROM visit_records
), parsed AS (
    SELECT *,
           CASE WHEN contains(text, '0000') THEN NULL
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
                WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%d/%m/%Y')
                WHEN regexp_full_match(text, '\d\d-\d\d-\d{4}') THEN try_strptime(text, '%d-%m-%Y')
           END::DATE AS birth_date
    FROM typed
)
SELECT row_id, CASE WHEN coalesce(text, '') = '' THEN 'blank' WHEN birth_date IS NULL THEN 'invalid'
       ELSE 'ok' END AS verdict,
       birth_date,
       (year(check_in) - year(birth_date) - (strftime(check_in, '%m%d') < strftime(birth_date, '%m%d'))::INT)::INT
           AS age
FROM parsed
