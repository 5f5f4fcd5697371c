WITH builds AS (
    SELECT build_id, min(build_started) AS started, max(build_finished) AS finished, list(dataset_id) AS datasets
    FROM model_results
    GROUP BY ALL
), billed AS (
    SELECT job_id, creation_time, destination.dataset_id,
           total_bytes_billed / pow(2, 40) * 6.25
               * CASE statement_type WHEN 'CREATE_MODEL' THEN 50 WHEN 'SCRIPT' THEN 0 ELSE 1 END AS dollars
    FROM warehouse_jobs
    WHERE starts_with(query_text, '/* {"app": "builder",')
)
SELECT build_id, count(job_id) AS jobs, coalesce(sum(dollars), 0) AS cost_usd, cost_usd * rate AS cost_local
FROM builds
JOIN {{_daily_rates}} ON day = (finished AT TIME ZONE 'America/Sao_Paulo')::DATE
LEFT JOIN billed ON creation_time BETWEEN started AND finished AND list_contains(datasets, dataset_id)
GROUP BY build_id, rate
