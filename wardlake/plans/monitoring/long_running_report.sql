WITH runs AS (
    SELECT run_id, min(flow_name) AS flow_name, min(start_time) AS started,
           first(state_name ORDER BY occurrence DESC, state_name = 'PENDING', state_name = 'RUNNING',
               state_name DESC) AS state,
           (epoch_us(TIMESTAMPTZ '2026-02-10 21:00:00Z') - epoch_us(started)) // 1000000 AS age
    FROM run_states
    WHERE occurrence <= TIMESTAMPTZ '2026-02-10 21:00:00Z'
    GROUP BY run_id
)
SELECT run_id, row_number() OVER (ORDER BY started, run_id) AS position, flow_name, state AS state_name,
       age AS duration_seconds,
       CASE WHEN age > 86400 THEN 'long' WHEN age > 43200 THEN 'warning' ELSE 'normal' END AS classification,
       concat_ws(' ', nullif(age // 86400, 0) || 'd', nullif(age // 3600 % 24, 0) || 'h',
                 nullif(age // 60 % 60, 0) || 'min', nullif(age % 60, 0) || 's') AS duration
FROM runs
WHERE state IN ('PENDING', 'RUNNING') AND age >= 300
