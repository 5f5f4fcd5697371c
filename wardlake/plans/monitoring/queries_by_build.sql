SELECT build_id, count(*) AS queries, coalesce(sum(total_bytes_billed / 2 ** 30), 0) AS gib_billed
FROM (
    SELECT build_id, total_bytes_billed
    FROM warehouse_jobs
    LEFT JOIN (SELECT DISTINCT build_id, build_started, build_finished FROM model_results)
        ON creation_time BETWEEN build_started AND build_finished
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY build_started, build_id) = 1
)
GROUP BY build_id
