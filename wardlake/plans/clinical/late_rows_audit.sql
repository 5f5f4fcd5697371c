WITH visits AS (
    SELECT DISTINCT row_id, created_at, received_at FROM visit_records
), days AS (
    SELECT DISTINCT created_at::DATE + unnest(range(40))::INT AS day FROM visits
), loads AS (
    SELECT day + unnest([INTERVAL 2 HOUR, INTERVAL 14 HOUR]) AS runs_at, (day - 3)::TIMESTAMP AS since, true AS regular
    FROM days
    UNION ALL
    SELECT day + INTERVAL 2 HOUR, day - INTERVAL 1 MONTH, false FROM days WHERE day(day) = 1
), taken AS (
    SELECT row_id, created_at, count(runs_at) AS loads, count(*) FILTER (regular) AS regular_loads
    FROM visits LEFT JOIN loads ON created_at BETWEEN since AND runs_at AND received_at <= runs_at
    GROUP BY ALL
)
SELECT created_at::DATE AS created_date, count(*) AS records, sum(loads)::BIGINT AS copies,
       count(*) FILTER (loads > 0 AND regular_loads = 0) AS monthly_only, count(*) FILTER (loads = 0) AS missed
FROM taken
GROUP BY ALL
