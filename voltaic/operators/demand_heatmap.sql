SELECT CAST(dayofweek(timezone('UTC', "timestamp")) AS INTEGER) AS day_of_week,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day,
       count(*) AS total_swaps, count(*) FILTER (WHERE outcome = 'success') AS successful_swaps,
       rha(avg(revenue_inr), 2) AS avg_revenue, rha(avg(duration_seconds), 0) AS avg_duration_s
FROM clean_events
WHERE "timestamp" >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
GROUP BY 1, 2 ORDER BY 1, 2
