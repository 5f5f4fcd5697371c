WITH results AS (
    SELECT build_id, result_status, model_name,
           coalesce(owner_team NOT IN ('dados', 'farmacia', 'regulacao', 'vigilancia'), true) AS unowned,
           CASE WHEN unowned THEN 'dados' ELSE owner_team END AS owner,
           replace(relation_name, '`', '') AS relation,
           CASE WHEN result_kind = 'freshness' AND result_status = 'fail' THEN concat(relation)
                WHEN result_kind = 'freshness' THEN concat(relation, ' (>=', limit_count, ' ', limit_period, ')')
                WHEN result_status = 'error' THEN concat(replace(message, '__', '_'))
                ELSE concat(message, ':', relation) END AS summary,
           bool_or(result_status IN ('fail', 'error')) OVER (PARTITION BY build_id) AS build_failed
    FROM model_results
    WHERE result_status IN ('fail', 'error', 'warn')
)
SELECT build_id,
       row_number() OVER (
           PARTITION BY build_id
           ORDER BY list_position(['fail', 'error', 'warn'], result_status), owner DESC, model_name DESC, summary DESC,
                    unowned DESC)::INT AS position,
       result_status, model_name, owner, unowned, summary, build_failed
FROM results
