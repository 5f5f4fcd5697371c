WITH runs AS (
    SELECT * FROM run_states
    QUALIFY row_number() OVER (
        PARTITION BY run_id
        ORDER BY occurrence DESC, state_name = 'PENDING', state_name = 'RUNNING', state_name DESC,
                 message DESC NULLS LAST, table_rows DESC NULLS LAST, flow_name DESC) = 1
), classed AS (
    SELECT flow_name, (occurrence AT TIME ZONE 'America/Sao_Paulo')::DATE AS run_date, table_rows,
           CASE WHEN state_name = 'COMPLETED' THEN CASE WHEN table_rows = 0 THEN 'empty' ELSE 'success' END
                WHEN state_name = 'CANCELLED' THEN 'cancelled'
                WHEN state_name NOT IN ('FAILED', 'CRASHED') THEN 'unfinished'
                WHEN contains(message, 'Invalid object name') THEN 'missing_table'
                WHEN regexp_matches(message, 'Cannot open database|requested by the login') THEN 'missing_database'
                WHEN contains(message, 'Login failed') THEN 'login'
                WHEN table_rows > 0 THEN 'partial'
                ELSE 'other' END AS outcome
    FROM runs
)
SELECT flow_name, run_date, outcome, count(*) AS runs, coalesce(sum(table_rows), 0)::BIGINT AS table_rows
FROM classed
GROUP BY ALL
