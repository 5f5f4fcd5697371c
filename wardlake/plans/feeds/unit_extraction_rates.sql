WITH counted AS (
    SELECT endpoint, target_date, scope AS area, count(*) AS requests, count(*) FILTER (success) AS succeeded,
           count(*) FILTER (NOT success AND contains(result, '404')) AS delayed,
           count(*) FILTER (NOT success AND contains(result, '503')) AS unavailable
    FROM (SELECT *, unnest([coalesce(area, '?'), 'ALL']) AS scope FROM {{_unit_requests}})
    GROUP BY ALL
)
SELECT endpoint, target_date, area, requests, 100 * succeeded / requests AS success_pct,
       100 * delayed / requests AS delay_pct, 100 * unavailable / requests AS outage_pct,
       100 * greatest(requests - succeeded - delayed - unavailable, 0) / requests AS other_pct
FROM counted
