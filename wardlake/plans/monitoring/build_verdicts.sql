SELECT build_id, count(*) AS results, count(*) FILTER (result_status = 'fail') AS fail_results,
       count(*) FILTER (result_status = 'error') AS error_results,
           count(*) FILTER (result_status = 'warn') AS warn_results,
       fail_results + error_results > 0 AS build_failed
FROM model_results
GROUP BY build_id
