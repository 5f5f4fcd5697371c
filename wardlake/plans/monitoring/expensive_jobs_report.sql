WITH jobs AS (
    SELECT job_id, job_user.email, billing_estimated_charge_in_usd AS cost_usd, destination.dataset_id,
           coalesce(destination.table_id, '') AS table_id
    FROM warehouse_jobs
    WHERE creation_time BETWEEN TIMESTAMPTZ '2026-02-09 21:00:00Z' AND TIMESTAMPTZ '2026-02-10 21:00:00Z'
)
SELECT job_id, row_number() OVER (ORDER BY cost_usd DESC, job_id) AS position,
       split_part(email, '@', 1) || '@...' AS masked_user,
       CASE WHEN dataset_id <> '' THEN dataset_id || '.' || table_id
            WHEN length(table_id) > 20 THEN left(table_id, 20) || '...' ELSE table_id END AS destination,
       cost_usd, cost_usd * rate AS cost_local, cost_local > 5 AS flagged
FROM jobs JOIN {{_daily_rates}} ON day = DATE '2026-02-10'
WHERE cost_usd > 0.5 AND NOT starts_with(email, 'scheduler')
