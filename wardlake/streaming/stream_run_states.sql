SELECT run_id,
       first(state_name ORDER BY occurrence DESC, state_name = 'PENDING', state_name = 'RUNNING',
           state_name DESC) AS state_name,
       min(occurrence) AS first_seen, max(occurrence) AS last_seen,
       bool_or(run_states.state_name IN ('FAILED', 'CRASHED')) AS ever_failed
FROM run_states
GROUP BY run_id
