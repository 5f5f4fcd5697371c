SELECT consumer, count(*) AS stale_tables, min(last_updated) AS oldest_update
FROM (SELECT unnest(affected_projects) AS consumer, last_updated FROM {{table_freshness_report}})
GROUP BY ALL
