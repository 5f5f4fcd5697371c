SELECT check_at, CASE WHEN check_at::TIME BETWEEN TIME '08:00' AND TIME '19:00' THEN 30 ELSE 60 END AS interval_minutes,
       check_at - to_minutes(interval_minutes) AS since
FROM generate_series(TIMESTAMP '2025-12-22 00:30:00', TIMESTAMP '2026-02-10 18:00:00',
    INTERVAL 30 MINUTE) AS times(check_at)
WHERE minute(check_at) = 0 OR (isodow(check_at) <= 5 AND check_at::TIME BETWEEN TIME '08:30' AND TIME '18:30')
