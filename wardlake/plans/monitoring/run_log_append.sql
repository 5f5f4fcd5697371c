SELECT run_id, state_name, message, local_time, local_time::DATE AS data_particao,
       (isodow(local_time) - 1)::INT AS weekday,
       isodow(local_time) <= 5 AND local_time::TIME BETWEEN TIME '07:45:00' AND TIME '19:15:00' AS working_hours,
       strftime(local_time, '%d/')
           || ['jan', 'fev', 'mar', 'abr', 'maio', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dec'][month(local_time)]
           || CASE WHEN strftime(local_time, '%H%M%S') = '000000' THEN ''
               ELSE strftime(local_time, ' %H:%M') END AS label
FROM (SELECT *, occurrence AT TIME ZONE 'America/Sao_Paulo' AS local_time FROM run_states)
